"""Tests for reading booking log files. The malformed lines are synthetic."""

import gzip

from slotcast.plans.cleaning import clean_bookings, clean_files, ingest_files
from slotcast.schemas import BOOKING_RECORD, CLEAN_BOOKINGS
from slotcast.session import session_setting
from slotcast.sources.booking_files import HEADER, read_booking_files
from slotcast.sources.tables import read_table
from slotcast.sources.text_files import list_csv_files, read_lines
from slotcast.streaming.bookings import FileIngest
from tests.rows import values, write_gzip

RIDE = "2021-03-26 08:00:00,1,12.97,77.59,13.1,77.7"

WELL_FORMED = {
    "t,n,1,2,3,4": ("t", "n", 1.0, 2.0, 3.0, 4.0),
    '"t","1,200","1","2.","-.5"," 4e1 "': ("t", "1,200", 1.0, 2.0, -0.5, 40.0),
    ',"",NaN,"NaN",,""': (None,) * 6,
    " É ,\\,+1, 2,3 ,0.30000000000000004": (
        " É ",
        "\\",
        1.0,
        2.0,
        3.0,
        0.30000000000000004,
    ),
    "#t,NaN,1,2,3,4": ("#t", "NaN", 1.0, 2.0, 3.0, 4.0),
    '",",a b,1,2,3,4': (",", "a b", 1.0, 2.0, 3.0, 4.0),
    "x" * 50_000 + ",n,1,2,3,4": ("x" * 50_000, "n", 1.0, 2.0, 3.0, 4.0),
}

MALFORMED = [
    " ",
    "t,n,1,2,3",
    "t,n,1,2,3,4,",
    't,"n,1,2,3,4',
    't,n"n,1,2,3,4',
    't,"a""b",1,2,3,4',
    't, "n",1,2,3,4',
    't,n,"1,5",2,3,4',
    *(
        f"t,n,{text},2,3,4"
        for text in ("no fix", "1°", " ", "nan", "Infinity", "1d", "0x1", "１")
    ),
    '"ts","number","pick_lat","pick_lng","drop_lat","drop_lng"',
    '",' * 20_000,
]


def test_lines_are_parsed_strictly(spark, tmp_path):
    write_gzip(tmp_path / "log.csv", HEADER, *WELL_FORMED, "", HEADER, *MALFORMED)
    records_df = read_booking_files(spark, str(tmp_path)).orderBy("record_no")
    actual = records_df.select(
        "record_no", "is_malformed", *BOOKING_RECORD.names, "line_text"
    ).collect()
    expected = [(False, *fields, None) for fields in WELL_FORMED.values()]
    expected += [(True, *[None] * 6, line) for line in MALFORMED]
    assert [tuple(row) for row in actual] == [
        (record_no, *row) for record_no, row in enumerate(expected, start=1)
    ]


def test_reads_all_csv_files_and_detects_compression_from_content(spark, tmp_path):
    write_gzip(tmp_path / "named [odd] 100%.csv", "a", "b", line_break="\r\n")
    (tmp_path / "plain.csv.gz").write_text("c\n")
    (tmp_path / "two_members.csv.gz").write_bytes(
        gzip.compress(b"d\n") + gzip.compress(b"\xff\n")
    )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not a log")
    (tmp_path / "_late.csv").write_text("e")
    write_gzip(tmp_path / ".b.csv.gz", "f")
    assert values(read_lines(spark, list_csv_files(spark, str(tmp_path)))) == [
        (".b.csv.gz", 1, "f"),
        ("_late.csv", 1, "e"),
        ("named [odd] 100%.csv", 1, "a"),
        ("named [odd] 100%.csv", 2, "b"),
        ("plain.csv.gz", 1, "c"),
        ("two_members.csv.gz", 1, "d"),
        ("two_members.csv.gz", 2, "�"),
    ]


def test_record_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = ["skipped" if i % 7 == 0 else "x" * (i % 90) for i in range(1_000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines_df = read_lines(
            spark, list_csv_files(spark, str(tmp_path)), skip=["skipped"]
        )
    assert values(lines_df, "record_no", "line_text") == list(
        enumerate((line for line in lines if "x" in line), start=1)
    )


def test_ingest_quarantines_raw_text_of_malformed_lines(spark, tmp_path):
    write_gzip(tmp_path / "files" / "a.csv", HEADER, RIDE, "export interrupted", RIDE)
    result = ingest_files(
        spark, *(str(tmp_path / name) for name in ("files", "table", "quarantine"))
    )
    assert result.report == {"records": 2, "malformed_lines": 1}
    assert values(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("a.csv", 2, "export interrupted")
    ]
    assert values(spark.read.parquet(str(tmp_path / "table")), "record_no") == [
        (1,),
        (3,),
    ]


def test_ingested_records_can_be_cleaned(spark, tmp_path):
    write_gzip(tmp_path / "inbox" / "a.csv", RIDE + "1", RIDE + "2")
    job = FileIngest(spark, str(tmp_path / "state"), str(tmp_path / "inbox"))
    job.catch_up(job.inbox.watch())
    assert values(
        clean_bookings(spark, job.records.path, str(tmp_path / "clean")).table,
        "drop_lng",
    ) == [(77.72,)]


def test_deduplication_keeps_last_record_by_file_name_and_line(
    spark, tmp_path, no_broadcasts
):
    write_gzip(tmp_path / "files" / "Z.csv", *[RIDE + "1"] * 5)
    write_gzip(tmp_path / "files" / "a.csv", RIDE + "2", RIDE + "3", RIDE + "4,broken")
    result = clean_files(
        spark, *(str(tmp_path / name) for name in ("files", "clean", "quarantine"))
    )
    assert values(result.table, "drop_lng") == [(77.73,)]
    assert (
        result.report["malformed_lines"],
        result.report["raw_rows"],
        result.report["after_rules"],
    ) == (1, 7, 1)


def test_clean_files_supports_hadoop_only_file_systems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.logs.link./data", tmp_path.as_uri()
    )
    write_gzip(tmp_path / "files" / "a.csv", HEADER, RIDE)
    clean_files(
        spark,
        *(f"viewfs://logs/data/{name}" for name in ("files", "clean", "quarantine")),
    )
    assert values(
        read_table(spark, "viewfs://logs/data/clean", CLEAN_BOOKINGS), "drop_lng"
    ) == [(77.7,)]


def test_redelivered_file_is_ingested_once(spark, tmp_path):
    def write_and_ingest(name, *lines):
        write_gzip(tmp_path / "inbox" / name, *lines)
        job = FileIngest(spark, str(tmp_path / "state"), str(tmp_path / "inbox"))
        job.catch_up(job.inbox.watch())
        return values(job.result())

    assert write_and_ingest("header.csv", HEADER) == []
    assert write_and_ingest("a.csv", RIDE, "t,n,1,2,3,4", "junk") == [
        ("a.csv", 2, 1, 1)
    ]
    assert write_and_ingest("a.csv", RIDE, "t,n,1,2,3,4", "junk") == [
        ("a.csv", 2, 1, 1)
    ]
    assert write_and_ingest("b.csv.gz", "junk") == [
        ("a.csv", 2, 1, 1),
        ("b.csv.gz", 0, 1, 0),
    ]
    assert (
        write_and_ingest("_late.csv", RIDE)[0]
        == write_and_ingest("_late.csv", RIDE)[0]
        == ("_late.csv", 1, 0, 1)
    )
    assert write_and_ingest(".b.csv.gz", RIDE)[:2] == [
        (".b.csv.gz", 1, 0, 1),
        ("_late.csv", 1, 0, 1),
    ]

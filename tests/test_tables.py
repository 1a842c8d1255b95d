"""Tests for schema-enforced table I/O and shared storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from slotcast.schemas import (
    DEMAND,
    DEMAND_LOADS,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIME,
    schema_of,
)
from slotcast.sources.small_tables import collect_at_most, create_small_table
from slotcast.sources.storage import (
    CHECKPOINT_DIR_KEY,
    Folder,
    materialize,
    get_checkpoint_dir,
)
from slotcast.sources.tables import (
    SchemaMismatch,
    conform_to_schema,
    read_table,
    write_csv,
)
from tests.rows import at, values, write_gzip

MIXED_TYPES_SCHEMA = schema_of(id=LONG, ts=TIME, name=TEXT, share=DOUBLE)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (-(2**63), at("0001-01-01 00:00:00"), ' a "quoted", name ', 0.1 + 0.2),
        (0, None, None, None),
        (900000000000000601, at("2020-09-27 03:00:00"), "é", 5e-324),
    ]
    assert (
        values(
            write_csv(
                create_small_table(spark, rows[1:], MIXED_TYPES_SCHEMA), str(tmp_path)
            )
        )
        == rows[1:]
    )
    write_csv(create_small_table(spark, rows, MIXED_TYPES_SCHEMA), str(tmp_path))
    actual = (
        read_table(spark, str(tmp_path), MIXED_TYPES_SCHEMA)
        .orderBy("id")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == rows


@pytest.mark.parametrize("name", ["grid.csv", "grid.csv.gz"])
def test_csv_columns_are_resolved_by_header_regardless_of_extension(
    spark, tmp_path, name
):
    write_gzip(
        tmp_path / name,
        "ts,extra,request_count,pickup_cluster",
        "2021-03-26 10:30:00,x,7,3",
    )
    assert values(read_table(spark, str(tmp_path / name), DEMAND)) == [
        (3, at("2021-03-26 10:30"), 7)
    ]
    with pytest.raises(SchemaMismatch, match="row_seq should be bigint but is missing"):
        read_table(spark, str(tmp_path), DEMAND_LOADS)


def test_reads_directory_with_plain_gzip_and_hidden_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    (tmp_path / "_late.csv").write_text("id\n2\n")
    write_gzip(tmp_path / "b.csv", "id", "3")
    write_gzip(tmp_path / ".b.csv.gz", "id", "4")
    assert values(read_table(spark, str(tmp_path), schema_of(id=LONG))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert values(
        read_table(spark, str(tmp_path / "_late.csv"), schema_of(id=LONG))
    ) == [(2,)]


@pytest.mark.parametrize("name", ["grid.csv", "grid.csv.gz"])
def test_integer_columns_accept_zero_fractional_part(spark, tmp_path, name):
    write_gzip(
        tmp_path / name, "pickup_cluster,ts,request_count", "3,2021-03-26 10:30:00,7.0"
    )
    assert values(read_table(spark, str(tmp_path), DEMAND)) == [
        (3, at("2021-03-26 10:30"), 7)
    ]


@pytest.mark.parametrize("name", ["grid.csv", "grid.csv.gz"])
@pytest.mark.parametrize(
    "line", ["3,2021-03-26 10:30:00,many", "3,2021-03-26 10:30:00,7.5", "3,noon,7"]
)
def test_read_fails_on_type_mismatch(spark, tmp_path, name, line):
    write_gzip(tmp_path / name, "pickup_cluster,ts,request_count", line)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_table(spark, str(tmp_path), DEMAND).collect()


def test_conform_to_schema_widens_integers_and_drops_extra_columns(spark):
    df = create_small_table(spark, [("x", 1)], schema_of(name=TEXT, id=INT))
    assert conform_to_schema(
        df, schema_of(id=LONG, ts=TIME), optional=["ts"]
    ).dtypes == [("id", "bigint")]


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "the table")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "the table")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def session_without_checkpoint_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session_without_checkpoint_folder(master))


def test_local_session_creates_default_checkpoint_dir():
    assert Path(
        get_checkpoint_dir(session_without_checkpoint_folder("local[2]"))
    ).is_dir()


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_json("first.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.publish_json("first.json", {})
    assert (folder.names(), folder.read_json("first.json")) == (
        ["first.json"],
        {"é": 1},
    )

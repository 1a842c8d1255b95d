"""CSV reading that detects compression from file content rather than the file extension.

Spark's readers infer the codec from the extension and skip names that start with ``_`` or ``.``. Files are therefore
listed through Hadoop, and any that Spark would skip or misread are aliased to a suitable name through a link in a
ViewFs mount table. The mount table is a reader option scoped to one read: nothing is copied, renamed or written.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    substring_index,
    unhex,
)

from slotcast.operators.lookup import Lookup
from slotcast.session import map_concurrently
from slotcast.sources.storage import CSV_SUFFIXES, Folder, is_visible, materialize

_GZIP_MAGIC = b"\x1f\x8b"
_PEEK_BYTES = 1 << 16
_MAX_LINES_PER_FILE = 500_000
_PLAIN_URI = re.compile(r"[\w/:.=@-]+", re.ASCII)
_VIEWFS_LINK_PATTERN = r"^viewfs://slotcast-\w+/\d+-(\w+)\.csv"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class CsvFile(NamedTuple):
    """A file's name and its full, percent-encoded URI."""

    name: str
    uri: str


def list_csv_files(spark: SparkSession, path: str) -> list[CsvFile]:
    """List the CSV files at a file or directory path, including partition directories and hidden files."""
    return sorted(
        CsvFile(*file)
        for file in Folder(spark, path).files()
        if file[0].endswith(CSV_SUFFIXES)
    )


def build_reader(
    spark: SparkSession, files: Sequence[CsvFile]
) -> tuple[DataFrameReader, list[str]]:
    """Return a reader and the paths to pass to it so that every file is read and gzip content is decompressed."""
    mount_table = f"slotcast-{uuid.uuid4().hex}"
    reader = spark.read
    paths = []
    signatures = map_concurrently(
        spark, lambda file: _peek(spark, file, len(_GZIP_MAGIC)), files
    )
    for index, (file, signature) in enumerate(zip(files, signatures)):
        suffix = ".csv.gz" if signature == _GZIP_MAGIC else ".csv"
        if (
            file.name.endswith(suffix)
            and is_visible(file.name)
            and _PLAIN_URI.fullmatch(file.uri)
        ):
            paths.append(file.uri)
        else:
            link = f"/{index}-{file.name.encode().hex()}{suffix}"
            reader.option(f"fs.viewfs.mounttable.{mount_table}.link.{link}", file.uri)
            paths.append(f"viewfs://{mount_table}{link}")
    return reader, paths


def read_lines(
    spark: SparkSession, files: Sequence[CsvFile], skip: Collection[str] = ()
) -> DataFrame:
    """Return ``file_name``, ``record_no`` (1-based) and ``line_text`` for each non-empty line not in ``skip``.

    Each task numbers the lines it scans and writes them to part files of bounded size. Although gzip is not
    splittable, only decompression is limited to a single task. Per-block line counts then provide the offsets
    that make record numbers consecutive within each file.
    """
    reader, paths = build_reader(spark, files)
    lines = reader.text(paths).filter(~col("value").isin("", *skip))
    lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "value",
        monotonically_increasing_id(),
    )
    lines = materialize(
        lines.toDF("path", "block", "line_text", "place"),
        "lines",
        max_rows_per_file=_MAX_LINES_PER_FILE,
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(F.sum(count("*")).over(preceding_blocks), lit(0))
    original_name = nullif(
        unhex(regexp_extract("path", _VIEWFS_LINK_PATTERN, 1)).cast("string"), lit("")
    )
    block_offsets = lines.groupBy("path", "block").agg(
        (lines_before + 1 - F.min("place")).alias("shift"),
        coalesce(original_name, substring_index("path", "/", -1)).alias("file_name"),
    )
    joined = Lookup(materialize(block_offsets, "blocks"), ["path", "block"]).join(
        lines, spread_by=["place"]
    )
    return joined.select(
        "file_name", (col("place") + col("shift")).alias("record_no"), "line_text"
    )


def read_first_line(spark: SparkSession, file: CsvFile) -> str:
    """Return the file's first line without its line terminator."""
    head = _peek(spark, file, _PEEK_BYTES)
    if head.startswith(_GZIP_MAGIC):
        head = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS).decompress(head)
    return head.partition(b"\n")[0].decode().rstrip("\r")


class Inbox:
    """A landing directory for incoming CSV files.

    Spark's streaming file source also skips hidden files. For each one, ``announce_hidden`` writes a small
    marker file to a separate directory, which the stream also monitors.
    """

    def __init__(self, spark: SparkSession, path: str, notices_path: str) -> None:
        self.spark = spark
        self.path = path
        self._notices = Folder(spark, notices_path)

    def watch(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return a stream with the ``file_name`` of each new file. Each name is processed only once."""
        self._notices.write_json("_inbox.json", self.path)
        options = {
            "fileNameOnly": True,
            "maxFileAge": "36500d",
            "maxFilesPerTrigger": files_per_batch,
        }
        visible = self.spark.readStream.load(
            self.path, "binaryFile", _FILE_SCHEMA, pathGlobFilter="[!_.]*", **options
        )
        hidden = self.spark.readStream.load(
            self._notices.path, "json", "file_name string", multiLine=True, **options
        )
        return hidden.union(visible.select(substring_index("path", "/", -1)))

    def announce_hidden(self) -> None:
        """Write a marker file for each new hidden file so that the stream discovers it."""
        for name in (
            file.name
            for file in list_csv_files(self.spark, self.path)
            if not is_visible(file.name)
        ):
            if (
                marker_name := f"{uuid.uuid5(uuid.NAMESPACE_URL, name)}.json"
            ) not in self._notices:
                self._notices.publish_json(marker_name, {"file_name": name})

    def files(self, batch: DataFrame) -> list[CsvFile]:
        """Collect the CSV files named in a micro-batch. Their number is bounded by ``files_per_batch``."""
        return [
            file
            for (name,) in batch.collect()
            for file in list_csv_files(self.spark, f"{self.path}/{name}")
        ]


def _peek(spark: SparkSession, file: CsvFile, num_bytes: int) -> bytes:
    return Folder(spark, unquote(file.uri).rpartition("/")[0]).read_bytes(
        file.name, num_bytes
    )

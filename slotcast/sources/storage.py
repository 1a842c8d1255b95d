"""Small-file I/O and scratch directories on the cluster's shared file system."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from slotcast.session import session_setting

# Writes a DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CSV_SUFFIXES = (".csv", ".csv.gz")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_dir_lock = threading.Lock()


class Folder:
    """A directory on local disk, HDFS or an object store, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_hadoop(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            filter(
                is_visible,
                (
                    entry.getPath().getName()
                    for entry in self._fs.listStatus(self._root)
                ),
            )
        )

    def files(self) -> Iterator[tuple[str, str]]:
        """Yield the name and URI of the file at this path, or of each file in the directory and its partitions."""
        folders = [self._root]
        for entry in (
            entry for folder in folders for entry in self._fs.listStatus(folder)
        ):
            path = entry.getPath()
            if entry.isFile():
                yield path.getName(), path.toUri().toString()
            elif "=" in path.getName():
                folders.append(path)

    def any_file(self) -> str | None:
        """Return the name of the first data file found at or under this path, without listing the rest."""
        files = self._fs.listFiles(self._root, True)
        while files.hasNext():
            if is_visible(name := files.next().getPath().getName()) or name.endswith(
                CSV_SUFFIXES
            ):
                return name
        return None

    def write_json(self, name: str, content: Any) -> None:
        """Create or overwrite a small JSON file."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        temp_name = f"_{name}.{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        if name in self or not self._fs.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes(name))

    def read_bytes(self, name: str, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or the first ``max_bytes`` bytes of any file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._entry(name)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"

    def _entry(self, name: str) -> Any:
        return self._to_hadoop(f"{self.path}/{name}")


def is_visible(name: str) -> bool:
    """Return whether Spark treats a file with this name as data rather than as a hidden file."""
    return not name.startswith(("_", "."))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata at or under ``path`` to detect added, removed or rewritten data files without reading them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="slotcast-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).new_temporary_folder(
        f"slotcast-{label}"
    )


def materialize(
    df: DataFrame, label: str, free_shuffles: bool = False, max_rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, to truncate its lineage and survive executor loss.

    ``free_shuffles`` makes Spark delete the upstream shuffle files immediately. It changes a session setting
    for the duration of the write, so do not use it with concurrent jobs.
    """
    return _write_and_read(
        df,
        f"{create_scratch_dir(df.sparkSession, label)}/rows",
        free_shuffles,
        max_rows_per_file,
    )


@contextmanager
def working_tables(
    spark: SparkSession, label: str, free_shuffles: bool = True
) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results in a directory deleted when the block exits."""
    scratch_dir = Folder(spark, create_scratch_dir(spark, label))
    try:
        yield lambda df: _write_and_read(
            df, f"{scratch_dir.path}/{uuid.uuid4().hex}", free_shuffles
        )
    finally:
        scratch_dir._fs.delete(scratch_dir._root, True)


def create_bucketed_table(
    spark: SparkSession,
    dfs: Iterable[DataFrame],
    label: str,
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Write one or more DataFrames to a table bucketed by ``key``, for shuffle-free joins and aggregations on it.

    Each DataFrame's shuffle files are freed before the next is computed. The table is registered in the catalog
    only while it is being written.
    """
    path = f"{create_scratch_dir(spark, label)}/rows"
    table_name = f"slotcast_{uuid.uuid4().hex}"
    path = Folder(spark, path).qualified_path()
    try:
        for df in dfs:
            with working_tables(spark, label) as materializer:
                materializer(df).write.bucketBy(num_buckets, key).saveAsTable(
                    table_name, "parquet", "append", path=path
                )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_and_read(
    df: DataFrame, path: str, free_shuffles: bool, max_rows_per_file: int = 0
) -> DataFrame:
    with (
        session_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true")
        if free_shuffles
        else nullcontext()
    ):
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

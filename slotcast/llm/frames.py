"""DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from slotcast.sources.storage import materialize

BLOCK_BYTES = 2 << 20
NULL_ID_RANK = 2**63 - 1
MAX_BROADCAST_LABELS = 1_000_000


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def id_rank() -> Column:
    """Return ``doc_id`` as a non-null sort key, with null ids sorting last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK))


def single_spaced(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, which need no replacement."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    nested_df = df.select("*", struct.alias(temp_col))
    return (
        nested_df.drop(*nested_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage and read it back, freeing upstream shuffle files immediately."""
    return materialize(df, label, free_shuffles=True)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``block_bytes`` each, for texts or lists of 32-bit ids. Rows are never split."""
    lengths = (
        pc.multiply(texts.value_lengths(), 4)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    sizes = lengths.to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func(texts, *others)`` as an Arrow UDF, one block at a time to bound memory usage.

    The first column must contain non-null text. The UDF is marked as non-deterministic only to stop
    Catalyst from evaluating it a second time for a filter.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in blocks(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    return arrow_udf(process_batches, result_type).asNondeterministic()(*columns)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sum_vectors(
    df: DataFrame, batch_to_vector: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size vectors computed from each record batch, pre-aggregating within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_vector, batches), np.zeros(size))
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    cell_sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), size).astype(
        np.float64
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` documents by id hash, returning the ``labels`` columns and the full ``text``.

    The labels are sampled first so that documents can be filtered in the scan stage. Labels are deduplicated,
    and those with no matching document are ignored. For duplicate document ids, the lexicographically smallest
    text is kept.
    """
    sample_df = (
        labels.dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), *labels.columns)
        .limit(max_documents)
    )
    sample_df = (
        broadcast(sample_df) if max_documents <= MAX_BROADCAST_LABELS else sample_df
    )
    joined_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        sample_df, "doc_id"
    )
    return joined_df.groupBy(*labels.columns).agg(F.min("text").alias("text"))

"""Scatter small request records from document blocks to the shards that own their keys, and gather the responses.

One Spark row per record is too expensive for operators that emit a record per word. Instead, all records from one
block to one shard are packed into a single binary value, which avoids per-row overhead. The text is never shuffled.
Keys are deduplicated per block, so even a hot key present in every document reaches its shard only once per block.
"""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from slotcast.llm.arrays import binary_array, flat_bytes
from slotcast.llm.frames import blocks, sanitize_text
from slotcast.session import shuffle_partitions

BlockContext = dict[str, np.ndarray | pa.RecordBatch | list[bytes]]
BlockRequests = tuple[np.ndarray, np.ndarray, BlockContext]

TEXT_BYTES_PER_SHARD = 8 << 20
# Each round rescans the text, so beyond this limit the round size grows instead of the round count.
MAX_ROUNDS = 12

# A block's context (flagged by is_note) is needed to interpret its responses and passes through one shard unchanged.
_PACKET_SCHEMA = "shard long, block long, is_note boolean, body binary"
# Contexts go to shards round-robin. Each partition's start is offset by this prime, close to its typical block count.
_CONTEXT_STRIDE = 101


def shard_count(
    docs: DataFrame, text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD
) -> int:
    """Return a shard count that bounds the text per shard and is a multiple of the shuffle partition count."""
    return shard_count_for_size(
        docs.sparkSession, total_text_bytes(docs), text_bytes_per_shard
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per document."""
    return docs.agg(F.sum(octet_length(sanitize_text()) + 1)).first()[0] or 0


def shard_count_for_size(
    spark: SparkSession,
    total_bytes: int,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> int:
    """Return the ``shard_count`` for ``total_bytes`` of text."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * (1 + total_bytes // (num_partitions * text_bytes_per_shard))


def round_count(total_bytes: int, text_bytes_per_round: int) -> int:
    """Return the number of rounds for ``total_bytes`` of text, to limit how much shuffle data is on disk at once."""
    return min(1 + total_bytes // text_bytes_per_round, MAX_ROUNDS)


def scatter_requests(
    docs: DataFrame,
    num_shards: int,
    build_requests: Callable[[pa.RecordBatch], BlockRequests],
) -> DataFrame:
    """Build request packets. ``build_requests`` maps a block of rows to records, their hashed keys and a context.

    Partitions are sorted first so that a retried task produces the same blocks and packets.
    """

    def scatter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(
            batch[rows] for batch in batches for rows in blocks(batch["text"])
        ):
            records, keys, context = build_requests(block)
            shard_ids = (keys % num_shards).astype(np.min_scalar_type(num_shards))
            block_id = partition_id << 32 | block_index
            yield _build_packets(
                *split_by_shard(records, shard_ids), block_id, is_note=False
            )
            context_shard = np.array(
                [(_CONTEXT_STRIDE * partition_id + block_index) % num_shards]
            )
            yield _build_packets(
                context_shard,
                pa.array([_serialize_context({**context, "shards": shard_ids})]),
                block_id,
                is_note=True,
            )

    return docs.sortWithinPartitions(xxhash64(*docs.columns)).mapInArrow(
        scatter_partition, _PACKET_SCHEMA
    )


def process_requests(
    packets: DataFrame,
    record_dtype: np.dtype,
    handler: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Build response packets. ``handler`` receives all records for one shard and returns one value per record."""
    return group_by_shard(packets).applyInArrow(
        lambda requests: _build_responses(requests, record_dtype, handler),
        _PACKET_SCHEMA,
    )


def process_requests_with_join(
    packets: DataFrame,
    lookup_df: DataFrame,
    record_dtype: np.dtype,
    lookup_fn: Callable[[np.ndarray, pa.Table], np.ndarray],
) -> DataFrame:
    """Build response packets with a join. ``lookup_fn`` receives one shard's records and its rows of ``lookup_df``.

    ``lookup_df`` is not shuffled if it is bucketed by ``shard``.
    """

    def join_shard(requests: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return _build_responses(
            requests, record_dtype, lambda records: lookup_fn(records, lookup_rows)
        )

    return (
        packets.groupBy("shard")
        .cogroup(lookup_df.groupBy("shard"))
        .applyInArrow(join_shard, _PACKET_SCHEMA)
    )


def gather_responses(
    packets: DataFrame,
    response_dtype: np.dtype,
    build_rows: Callable[[np.ndarray, BlockContext], pa.Table],
    schema: str,
) -> DataFrame:
    """Build the result rows. ``build_rows`` receives one block's responses, in request order, and its context."""

    def gather_block(block_packets: pa.Table) -> pa.Table:
        context = _deserialize_context(
            block_packets.filter(pc.field("is_note"))["body"][0].as_py()
        )
        payloads = block_packets.filter(~pc.field("is_note")).sort_by("shard")["body"]
        responses = np.empty(len(context["shards"]), response_dtype)
        responses[np.argsort(context["shards"], kind="stable")] = decode_records(
            payloads, response_dtype
        )[0]
        return build_rows(responses, context)

    return packets.groupBy("block").applyInArrow(gather_block, schema)


def group_by_shard(df: DataFrame, num_partitions: int | None = None) -> GroupedData:
    """Group by shard, assigning the equally sized shards to partitions round-robin because hashing would cause skew."""
    num_partitions = num_partitions or shuffle_partitions(df.sparkSession)
    partitioned_df = df.withColumn(
        "task", (col("shard") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned_df.groupBy("task", "shard")


def split_by_shard(
    records: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids of the non-empty shards and each shard's records packed into one binary value."""
    sort_order = np.argsort(shard_ids, kind="stable")
    sorted_shard_ids = shard_ids[sort_order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_shard_ids, prepend=-1))
    return sorted_shard_ids[starts], binary_array(
        records.take(sort_order), np.append(starts, len(records))
    )


def decode_records(
    payloads: pa.ChunkedArray, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary payloads into a flat array of records and the payloads' offsets within it."""
    data, offsets = flat_bytes(payloads.combine_chunks())
    records = data.view(record_dtype)
    return records, offsets // records.itemsize


def _build_responses(
    packets: pa.Table,
    record_dtype: np.dtype,
    handler: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    packets = packets.select(["shard", "block", "is_note", "body"])
    requests = packets.filter(~pc.field("is_note"))
    if not len(requests):
        return packets
    records, offsets = decode_records(requests["body"], record_dtype)
    responses = requests.drop_columns("body").append_column(
        "body", binary_array(handler(records), offsets)
    )
    return pa.concat_tables([responses, packets.filter(pc.field("is_note"))])


def _build_packets(
    shard_ids: np.ndarray, payloads: pa.Array, block_id: int, is_note: bool
) -> pa.RecordBatch:
    columns = [
        shard_ids.astype(np.int64),
        np.full(len(shard_ids), block_id),
        np.full(len(shard_ids), is_note),
        payloads,
    ]
    return pa.record_batch(columns, ["shard", "block", "is_note", "body"])


def _serialize_context(context: BlockContext) -> bytes:
    return zstandard.compress(pickle.dumps(context), 1)


def _deserialize_context(payload: bytes) -> BlockContext:
    return pickle.loads(zstandard.decompress(payload))

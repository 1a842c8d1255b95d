"""Skew-resistant exact deduplication using salted aggregation.

Texts are compared after collapsing each whitespace run to one space, and null is treated as empty. Duplicates are
aggregated in three stages. Each groups by both digest and full content, so hash collisions cannot merge texts.

1. Each task aggregates its own duplicates (the map-side partial phase of the first aggregation).
2. Duplicates are grouped by digest and salt. Each salt covers a few input partitions, which bounds the group size.
3. The per-salt results, one row each, are merged by digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    spark_partition_id,
    struct,
)

from slotcast.llm.frames import id_rank, single_spaced, store, sanitize_text

PARTITIONS_PER_SALT = 16

_DEDUP_KEYS = ("text_sha256", "content")


def find_exact_duplicate_groups(
    docs: DataFrame, partitions_per_salt: int = PARTITIONS_PER_SALT
) -> DataFrame:
    """Return the duplicate group of each input row as ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id in the group, and is null only if all its ids are null. Exactly one row per group
    is marked ``kept``, even if several share that id. Other columns are ignored, and texts are compared in full.
    """
    doc_id = col("payload.doc_id")
    salted_df = _aggregate_by_salted_key(
        docs,
        struct("doc_id"),
        partitions_per_salt,
        F.min(doc_id).alias("winner_id"),
        collect_list("payload").alias("members"),
    )
    # ``ticket`` is a surrogate key that replaces the member list in the final aggregation.
    # Materializing it keeps the generated ids stable across task retries.
    salted_df = store(
        salted_df.withColumn("ticket", monotonically_increasing_id()), "salt-winners"
    )

    groups_df = salted_df.groupBy(*_DEDUP_KEYS).agg(
        F.min(struct(isnull("winner_id"), "winner_id", "ticket")).alias("winner"),
        F.sum("copies").alias("group_size"),
        collect_list("ticket").alias("tickets"),
    )
    group_lookup_df = groups_df.select(
        explode("tickets").alias("ticket"), "winner", "group_size", "text_sha256"
    )
    members_df = salted_df.select(
        "ticket", array_sort("members.doc_id").alias("ids")
    ).join(group_lookup_df, "ticket")
    return members_df.select("*", posexplode("ids").alias("place", "doc_id")).select(
        "doc_id",
        col("winner.winner_id").alias("keep_id"),
        "group_size",
        ((col("ticket") == col("winner.ticket")) & (col("place") == 0)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, partitions_per_salt: int = PARTITIONS_PER_SALT
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each duplicate group, with all columns unchanged.

    Ties are broken arbitrarily. Full rows are carried through the aggregation to avoid joining back to the input.
    """
    payload = struct(id_rank().alias("rank"), struct("*").alias("row"))
    min_rank_payload = min_by("payload", "payload.rank").alias("payload")
    salted_df = _aggregate_by_salted_key(
        docs, payload, partitions_per_salt, min_rank_payload
    )
    return salted_df.groupBy(*_DEDUP_KEYS).agg(min_rank_payload).select("payload.row.*")


def _aggregate_by_salted_key(
    docs: DataFrame, payload: Column, partitions_per_salt: int, *agg_exprs: Column
) -> DataFrame:
    salt = floor(spark_partition_id() / partitions_per_salt)
    salted_df = docs.select(
        single_spaced(sanitize_text()).alias("content"),
        salt.alias("salt"),
        payload.alias("payload"),
    )
    hashed_df = salted_df.withColumn("text_sha256", sha2("content", 256))
    return hashed_df.groupBy("text_sha256", "salt", "content").agg(
        count("*").alias("copies"), *agg_exprs
    )

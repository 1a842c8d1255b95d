"""Near-duplicate detection with MinHash LSH buckets and star graphs of candidate edges.

Identical texts are collapsed into one *node*. In each bucket, the node with the fewest shingles is the centre of a
star and is compared with the others by exact Jaccard similarity, so a bucket of n nodes costs n - 1 comparisons.
This resolves nearly all buckets.

Two members may match each other even if neither matches the centre. To find all such edges, nodes in buckets that
still span multiple connected components are rebucketed by their rarest shingles. This prefix filter (Xiao et al.,
2008) is exact, and separates texts that only share a passage or are insufficiently similar variants of one text. The
new buckets are processed in rounds, each selecting more centres and then removing them, until no bucket spans
multiple components.

Buckets and components can be arbitrarily skewed. They are only reduced with partial aggregation, or joined between
materialized tables, where Spark splits skewed partitions. Joins that carry texts are salted.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from slotcast.llm.arrays import list_array
from slotcast.llm.components import connected_components
from slotcast.llm.frames import (
    id_rank,
    map_texts,
    store,
    sanitize_text,
    deterministic_uniform,
    temp_column_name,
    with_struct_fields,
)
from slotcast.llm.minhash import MinHasher
from slotcast.operators.lookup import salt_column, salted_join
from slotcast.sources.storage import Materializer, working_tables

MIN_JACCARD_PERCENT = 80
STAR_GROWTH = 16

# ``label`` is the node's current component. ``reach`` is an upper bound on its shingle overlap with a match in this bucket.
_MEMBER_COLUMNS = ("bucket", "node", "size", "label", "reach")


def with_near_duplicate_groups(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Cluster near-duplicate documents and add ``n_shingles``, ``component_id`` and ``kept``.

    Documents are connected if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    ``kept`` is true if ``component_id`` equals the row's ``doc_id``, so duplicate rows get the same result. Texts
    that are null or have no words have no shingles and no edges. Texts are not truncated. ``docs`` is read three
    times and must not change between reads.
    """
    nodes = _cluster_nodes(docs, hasher, min_percent)
    join_keys = [temp_column_name(), temp_column_name()]
    result_col = temp_column_name()
    salted = nodes.select(
        "digest", explode("salts"), struct("size", "winner.first_id")
    ).toDF(*join_keys, result_col)
    # Precompute the join keys so Spark can prune the text before the shuffle if the caller does not use it.
    keyed = docs.withColumns(
        dict(zip(join_keys, (_digest(), salt_column(docs.sparkSession, "doc_id"))))
    )
    joined = keyed.join(salted.hint("shuffle_hash"), join_keys, "left").drop(*join_keys)
    component_id = col(f"{result_col}.first_id")
    output_fields = struct(
        col(f"{result_col}.size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
    return with_struct_fields(joined, output_fields).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return exactly one unchanged row per ``with_near_duplicate_groups`` component, choosing one with the smallest id."""
    nodes = _cluster_nodes(docs, hasher, min_percent)
    representatives = nodes.filter(col("digest") == col("winner.digest")).select(
        "rank", "digest"
    )
    return (
        _deduplicate_by_key(docs, struct("*"))
        .join(representatives, ["rank", "digest"], "left_semi")
        .select("row.*")
    )


def _digest() -> Column:
    """Return the exact-duplicate key: the text's SHA-256, or the id for texts without words, which never match others."""
    has_words = sanitize_text().rlike(r"[^\x20\x09-\x0D]")
    return when(has_words, unhex(sha2(sanitize_text(), 256))).otherwise(
        id_rank().cast("string").cast("binary")
    )


def _deduplicate_by_key(docs: DataFrame, payload: Column) -> DataFrame:
    keyed = docs.select(
        id_rank().alias("rank"), _digest().alias("digest"), payload.alias("row")
    )
    return keyed.dropDuplicates(["rank", "digest"])


def _centre_priority() -> Column:
    """Return the sort key for selecting centres, lowest first.

    The node with the fewest shingles, counting rare ones twice, tends to match the most other nodes.
    """
    return shiftleft(2 * col("size") - col("reach"), 31) + shiftrightunsigned(
        xxhash64("node"), 33
    )


def _cluster_nodes(docs: DataFrame, hasher: MinHasher, min_percent: int) -> DataFrame:
    """Return one row per distinct text, with its component's representative in ``winner``."""
    sketches = docs.select(
        "doc_id",
        _digest().alias("digest"),
        map_texts(
            hasher.sketch, "size long, buckets array<long>", sanitize_text()
        ).alias("sketch"),
    )
    nodes = sketches.groupBy("digest").agg(
        F.min(id_rank()).alias("rank"),
        F.min("doc_id").alias("first_id"),
        collect_set(salt_column(docs.sparkSession, "doc_id")).alias("salts"),
        first("sketch.size").alias("size"),
        first("sketch.buckets").alias("buckets"),
    )
    with working_tables(docs.sparkSession, "near-copies") as materialize:
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
        members = _find_candidate_buckets(nodes, materialize)
        candidates = nodes.select("node", "rank", "digest").join(
            members, "node", "left_semi"
        )
        texts = (
            _deduplicate_by_key(docs, sanitize_text())
            .join(candidates, ["rank", "digest"])
            .selectExpr("node", "row AS text")
        )
        labels = _StarSearch(
            materialize(texts), hasher, min_percent, materialize
        ).components(members)

        node_key = struct("rank", "digest", "first_id")
        representatives = materialize(
            nodes.join(labels, "node")
            .groupBy("label")
            .agg(F.min(node_key).alias("winner"))
        )
        clustered = nodes.join(labels.join(representatives, "label"), "node", "left")
        representative = coalesce("winner", node_key).alias("winner")
        return store(
            clustered.select("rank", "digest", "salts", "size", representative),
            "near-copy-groups",
        )


def _find_candidate_buckets(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of buckets with at least two nodes as singleton components, marking one centre per bucket."""
    members = nodes.select(
        explode("buckets").alias("bucket"), "node", "size", col("size").alias("reach")
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("nodes"), F.min(_centre_priority()).alias("first")
    )
    members = members.join(
        materialize(bucket_stats.filter("nodes > 1")).hint("shuffle_hash"), "bucket"
    )
    initial_columns = {
        "label": col("node"),
        "is_centre": _centre_priority() == col("first"),
    }
    return materialize(
        members.withColumns(initial_columns).select(*_MEMBER_COLUMNS, "is_centre")
    )


@dataclass(frozen=True)
class _StarSearch:
    texts: DataFrame
    hasher: MinHasher
    min_percent: int
    keep: Materializer

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``node`` and component ``label`` of every node with at least one verified edge."""
        labels = members.select("node", "label").limit(0)
        round_index = 0
        while not members.isEmpty():
            verified_edges = self._confirm(self._star_edges(members))
            if not verified_edges.isEmpty():
                labels = connected_components(verified_edges.union(labels), self.keep)
            remaining = (
                members.filter("NOT is_centre")
                .drop("label")
                .join(labels, "node", "left")
            )
            remaining = self.keep(
                remaining.withColumn("label", coalesce("label", "node")).select(
                    *_MEMBER_COLUMNS
                )
            )
            members = self._unsettled(
                remaining if round_index else self._by_rare_shingles(remaining),
                stars=STAR_GROWTH**round_index,
            )
            round_index += 1
        return labels

    def _may_link(
        self, max_overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether sets of these sizes would meet the Jaccard threshold if they shared ``max_overlap`` shingles."""
        return 100 * max_overlap >= self.min_percent * (
            left_size + right_size - max_overlap
        )

    def _star_edges(self, members: DataFrame) -> DataFrame:
        centres = members.filter("is_centre").select(
            "bucket", struct(*_MEMBER_COLUMNS[1:]).alias("hub")
        )
        edges = (
            members.join(centres, "bucket")
            .filter("label != hub.label AND (NOT is_centre OR node > hub.node)")
            .filter(
                self._may_link(
                    least("reach", "hub.reach"), col("size"), col("hub.size")
                )
            )
        )
        edge_columns = (
            "node",
            "label",
            col("hub.node").alias("centre"),
            col("hub.label").alias("centre_label"),
        )
        return self.keep(edges.select(*edge_columns).distinct())

    def _confirm(self, edges: DataFrame) -> DataFrame:
        centre_texts = self.texts.toDF("centre", "centre_text")
        pairs = salted_join(edges, centre_texts, ["centre"], spread_by=["node"]).join(
            self.texts, "node"
        )
        compare = partial(_meets_jaccard_threshold, self.hasher, self.min_percent)
        compared = pairs.withColumn(
            "alike", map_texts(compare, "boolean", col("text"), col("centre_text"))
        )
        return self.keep(compared.filter("alike").select("label", "centre_label"))

    def _unsettled(self, members: DataFrame, stars: int) -> DataFrame:
        """Return the members of buckets that span multiple components, and mark the next round's centres.

        Members that cannot meet the threshold even against the bucket's smallest node are pruned. ``strays`` counts
        the nodes outside a bucket's largest component. If there are few, all become centres, which resolves the
        bucket. Otherwise about ``stars`` of them are sampled.
        """
        component_stats = members.groupBy("bucket", "label").agg(
            count("*").alias("nodes"),
            F.min(_centre_priority()).alias("first"),
            F.min("size").alias("smallest"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.min("first").alias("first"),
            F.min("smallest").alias("smallest"),
            max_by("label", "nodes").alias("main_label"),
            (F.sum("nodes") - F.max("nodes")).alias("strays"),
        )
        members = members.join(self.keep(bucket_stats.filter("strays > 0")), "bucket")
        members = members.filter(
            self._may_link(col("reach"), col("size"), col("smallest"))
        )
        is_sampled = (col("strays") <= STAR_GROWTH * stars) | (
            deterministic_uniform("node") * col("strays") < stars
        )
        is_centre = (_centre_priority() == col("first")) | (
            col("label") != col("main_label")
        ) & is_sampled
        return self.keep(members.select(*_MEMBER_COLUMNS, is_centre.alias("is_centre")))

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket the nodes of unresolved buckets by each shingle that could be the rarest one shared with a match.

        Such a match can share only that shingle and more frequent ones, so their count is the overlap bound ``reach``.
        """
        unresolved = (
            members.groupBy("bucket")
            .agg((F.min("label") < F.max("label")).alias("spans"))
            .filter("spans")
        )
        nodes = members.join(self.keep(unresolved), "bucket", "left_semi").select(
            "node", "size", "label"
        )
        texts = self.texts.join(nodes.dropDuplicates(["node"]), "node")
        hashes = map_texts(
            partial(_shingle_lists, self.hasher), "array<long>", col("text")
        )
        shingle_sets = self.keep(texts.select(*nodes.columns, hashes.alias("shingles")))

        shingles = shingle_sets.select(
            *nodes.columns, explode("shingles").alias("bucket")
        )
        shingle_counts = self.keep(
            shingles.groupBy("bucket").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
        ranked = shingles.join(shingle_counts, "bucket").withColumn(
            "reach", row_number().over(frequency_window).cast("long")
        )
        return self.keep(
            ranked.filter(
                self._may_link(col("reach"), col("size"), col("reach"))
            ).select(*_MEMBER_COLUMNS)
        )


def _shingle_lists(hasher: MinHasher, texts: pa.Array) -> pa.Array:
    hashes, offsets = hasher.shingle_hashes(texts)
    return list_array(hashes.view(np.int64), offsets)


def _meets_jaccard_threshold(
    hasher: MinHasher, min_percent: int, left_texts: pa.Array, right_texts: pa.Array
) -> pa.Array:
    shingle_set = lru_cache(maxsize=8)(hasher.shingle_set)

    def is_similar(left_text: bytes, right_text: bytes) -> bool:
        left = shingle_set(left_text)
        right = shingle_set(right_text)
        overlap = len(left & right)
        return 100 * overlap >= min_percent * (len(left) + len(right) - overlap)

    return pa.array(
        map(
            is_similar,
            *(
                texts.cast(pa.binary()).to_pylist()
                for texts in (left_texts, right_texts)
            ),
        ),
        pa.bool_(),
    )

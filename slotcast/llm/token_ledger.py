"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so changes never require a corpus scan: an insert adds a document's counts, a delete subtracts
them, and an update does both. A batch costs one aggregation of its own rows, regardless of the corpus size.
"""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    explode,
    grouping,
    lit,
    map_from_arrays,
)

from slotcast.llm.arrays import list_array
from slotcast.llm.frames import map_texts, sanitize_text
from slotcast.llm.vocabularies import Vocabulary
from slotcast.sources.storage import Folder

KEY_COLUMNS = ("source", "lang", "tokenizer")
COUNT_COLUMNS = ("n_docs", "n_chars", "n_tokens")

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in KEY_COLUMNS),
        *(f"{name} long" for name in COUNT_COLUMNS),
    ]
)


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_chars, n_tokens`` for each input row and vocabulary.

    Counts cover the full text and exclude BOS and EOS tokens; null text has no tokens. Other columns are ignored.
    """

    def count_block_tokens(texts: pa.Array) -> pa.Array:
        counts = np.column_stack(
            [np.diff(vocabulary.encode(texts)[1]) for vocabulary in vocabularies]
        )
        return list_array(counts.ravel(), np.arange(len(texts) + 1) * len(vocabularies))

    counts_df = docs.select(
        "doc_id",
        "source",
        "lang",
        char_length(sanitize_text()).cast("long").alias("n_chars"),
        map_texts(count_block_tokens, "array<long>", sanitize_text()).alias("counts"),
    )
    counts_by_version = map_from_arrays(
        lit([vocabulary.version for vocabulary in vocabularies]), "counts"
    )
    exploded_df = counts_df.select(
        "*", explode(counts_by_version).alias("tokenizer", "n_tokens")
    )
    return exploded_df.select("doc_id", *KEY_COLUMNS, "n_chars", "n_tokens")


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for rows from ``count_tokens``. Duplicate rows are each counted."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas that retract rows, given their original counts."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace ``before`` with ``after``, which may differ in counts, source or language."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    count_exprs = [lit(1), *(coalesce(name, lit(0)) for name in COUNT_COLUMNS[1:])]
    delta_exprs = [
        (sign * expr).cast("long").alias(name)
        for expr, name in zip(count_exprs, COUNT_COLUMNS)
    ]
    return counts.select(
        *(col(name).cast("string") for name in KEY_COLUMNS), *delta_exprs
    )


class TokenLedger:
    """A directory-backed store of token totals that applies each batch of deltas exactly once.

    A commit writes a new snapshot of the totals, then publishes a numbered manifest in ``receipts/`` with its path and
    all committed batch ids. Snapshots without a manifest are never read, so an interrupted commit has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._receipts = Folder(spark, f"{path}/receipts")

    def totals(self) -> DataFrame:
        """Return ``COUNT_COLUMNS`` totals by ``KEY_COLUMNS``. Null keys are valid; all-zero rows are omitted."""
        return self._totals_of(self._latest())

    def rollup(self) -> DataFrame:
        """Return the totals, with subtotals by source and by language and a grand total for each tokenizer."""
        grouping_sets = [
            ["tokenizer", *dimensions]
            for dimensions in (["source", "lang"], ["source"], ["lang"], [])
        ]
        grouping_flags = [
            (grouping(name) == 1).alias(f"all_{name}s") for name in ("source", "lang")
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEY_COLUMNS)
            .agg(*grouping_flags, *(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch idempotently, returning False if its id was already committed. Suitable for ``foreachBatch``.

        Batches may be empty or out of order, so a total can go negative if a delete arrives before its insert.
        If two writers commit concurrently, the slower one gets a ``FileExistsError`` and can safely retry.
        """
        latest = self._latest()
        if str(batch_id) in latest["batches"]:
            return False
        agg_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
        totals = (
            self._totals_of(latest)
            .unionByName(deltas.select(*KEY_COLUMNS, *COUNT_COLUMNS))
            .groupBy(*KEY_COLUMNS)
            .agg(*agg_exprs)
        )
        snapshot_path = f"totals/{uuid.uuid4().hex}"
        totals.filter(
            " OR ".join(f"{name} != 0" for name in COUNT_COLUMNS)
        ).write.parquet(f"{self._path}/{snapshot_path}")
        manifest = {
            "number": latest["number"] + 1,
            "batches": [*latest["batches"], str(batch_id)],
            "table": snapshot_path,
        }
        self._receipts.publish_json(f"{manifest['number']:012}.json", manifest)
        return True

    def _latest(self) -> dict:
        file_names = self._receipts.names()
        return (
            self._receipts.read_json(file_names[-1])
            if file_names
            else {"number": 0, "batches": [], "table": None}
        )

    def _totals_of(self, manifest: dict) -> DataFrame:
        paths = [f"{self._path}/{manifest['table']}"] if manifest["table"] else []
        return self._spark.read.schema(_SCHEMA).parquet(*paths)

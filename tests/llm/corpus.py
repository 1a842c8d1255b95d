"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotcast.schemas import LONG, TEXT, schema_of
from slotcast.sources.small_tables import create_small_table

DOCUMENTS = schema_of(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)

SYLLABLES = {
    "en": "th he in er an ing ed ly wh st".split(),
    "fi": "kaa ssa lle ää yt inen uu ko vä tti".split(),
    "ru": "ов на ст ко при ый ла же ть до".split(),
}

# Column names that operators use for outputs or intermediate results.
_CONFLICTING_COLUMNS = """salt digest node label size rank content payload ticket flags shard block model count rate copies score
    kept n_tokens n_words posteriors component_id token_ids lang_pred kept_text script reason domain row""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n\v\f ", "en", "web"),
    (9004, "12 345 !?", "en", None),
    (9005, "one", None, "web"),
    (9006, "no\u00a0break\u2003wide\x1cspace \x00 nul 😀 İstanbul ▁mark", "en", "web"),
    (9007, generate_text(7, 30_000), "en", "books"),
    (9008, "x" * 100_000, "en", "web"),
    (9009, generate_text(9, 80), "en", "web"),
    (9009, generate_text(9, 80), "en", "web"),
    (9010, generate_text(10, 80), "en", "web"),
    (9010, generate_text(11, 80), "en", "web"),
    (None, generate_text(12, 80), "en", "web"),
    (None, generate_text(10, 80), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(13, 80), "en", "web"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to expose name collisions."""
    df = create_small_table(
        spark,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
        DOCUMENTS,
    )
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in [*_CONFLICTING_COLUMNS, "dotted.name"]),
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching Spark's default ordering."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )

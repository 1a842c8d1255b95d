"""Broadcast and salted joins between a large fact table with skewed keys and a smaller lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from slotcast.schemas import TEXT
from slotcast.session import shuffle_partitions

BROADCAST_SETTING = "spark.slotcast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_BYTES_PER_FIELD = 16


class Lookup:
    """A flat lookup table that chooses a join strategy from its estimated size. Joins are null-safe.

    If the table fits within ``spark.slotcast.maxBroadcastBytes`` it is broadcast and the facts are not shuffled.
    Otherwise the facts are salted, and each lookup row is replicated only for the salts that occur with its
    key. This spreads hot keys across the cluster without needlessly replicating rare keys.

    The table is read more than once, so it should be materialized or cheap to recompute.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]) -> None:
        self.table, self.key = table, list(key)

    @classmethod
    def of_keys(cls, df: DataFrame, key: Sequence[str]) -> Lookup:
        """Create a lookup containing only the distinct keys of ``df``."""
        return cls(df.select(*key).distinct(), key)

    @classmethod
    def of_counted(cls, table: DataFrame, key: Sequence[str], row_count: int) -> Lookup:
        """Create a lookup with a known row count, estimating its size without a scan if it has no string columns."""
        lookup = cls(table, key)
        if all(field.dataType != TEXT for field in table.schema):
            threshold = table.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
            lookup.is_broadcast = row_count * len(
                table.columns
            ) * _BYTES_PER_FIELD <= int(threshold)
        return lookup

    def at_most(self, max_rows: int, max_text_bytes: int = 0) -> Lookup:
        """Return this lookup, skipping the size scan if the bounds on rows and total text bytes allow a broadcast."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        if max_rows * len(
            self.table.columns
        ) * _BYTES_PER_FIELD + max_text_bytes <= int(threshold):
            self.is_broadcast = True
        return self

    @cached_property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return _size_in_bytes(self.table) <= int(threshold)

    def join(
        self, facts: DataFrame, spread_by: Sequence[str] = (), how: str = "inner"
    ) -> DataFrame:
        """Join the facts to the table. To salt repeated keys, pass fact columns that vary within a key as ``spread_by``."""
        if self.is_broadcast:
            return _null_safe_join(facts, broadcast(self.table), self.key, how)
        if not spread_by:
            return _null_safe_join(facts, self.table, self.key, how)
        return salted_join(facts, self.table, self.key, spread_by, how)


def salt_column(spark: SparkSession, *spread_by: Column | str) -> Column:
    """Return a salt that hashes a key's rows into several times as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(*spread_by), lit(4 * shuffle_partitions(spark)))


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a table of any size, salting the join key to spread hot keys across tasks. Reads facts twice."""
    salted_facts = facts.withColumn("salt", salt_column(facts.sparkSession, *spread_by))
    salted_table = _null_safe_join(
        salted_facts.select(*key, "salt").distinct(), table, list(key), "inner"
    )
    return _null_safe_join(salted_facts, salted_table, [*key, "salt"], how).drop("salt")


def _size_in_bytes(table: DataFrame) -> int:
    text_size_exprs = [
        f"nvl(octet_length({field.name}), 0)"
        for field in table.schema
        if field.dataType == TEXT
    ]
    row_bytes = " + ".join(
        [str(_BYTES_PER_FIELD * len(table.columns)), *text_size_exprs]
    )
    return table.selectExpr(f"sum({row_bytes})").first()[0] or 0


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: list[str], how: str
) -> DataFrame:
    aliases = {name: f"matched_{name}" for name in key}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), condition or lit(True), how
    ).drop(*aliases.values())

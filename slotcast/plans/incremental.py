"""Stored tables that are updated incrementally with each load instead of being rebuilt.

Loads are numbered 0, 1, 2 and so on. Applying a load is idempotent: a committed load is skipped, and an
interrupted load can safely be retried.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from slotcast.functions.evaluation import as_column
from slotcast.functions.timeslots import day_number
from slotcast.operators import cleaning, features
from slotcast.operators.dedup import keep_first, keep_last
from slotcast.operators.fence import fence
from slotcast.operators.lookup import Lookup
from slotcast.operators.rider_history import with_gaps
from slotcast.schemas import (
    CLEAN_BOOKINGS,
    DEMAND_LOADS,
    DOUBLE,
    LONG,
    PICKUP,
    RAW_BOOKINGS,
    COORDINATE_FIELDS,
    TEXT,
    TIME,
    ZONE,
    ZONE_SLOT,
    schema_of,
)
from slotcast.session import session_setting
from slotcast.settings import DAY_SECONDS, DEFAULT_RULES, CleaningRules
from slotcast.sources.batch_tables import AppendTable, KeyedTable, day_stats_agg
from slotcast.sources.storage import Materializer, working_tables
from slotcast.sources.tables import conform_to_schema

_PARSED_BOOKINGS_SCHEMA = schema_of(
    row_seq=LONG,
    ts=TIME,
    number=LONG,
    ts_spelling=TEXT,
    number_spelling=TEXT,
    **COORDINATE_FIELDS,
)
# For a single-use pickup, day_sum equals the day number of that use.
_PICKUP_COUNTS_SCHEMA = schema_of(
    number=LONG, pick_lat=DOUBLE, pick_lng=DOUBLE, uses=LONG, day_sum=LONG
)
_RIDER_DAY_KEY = ["number", "day"]


def split_into_loads(
    df: DataFrame, order_col: Column | str, num_loads: int
) -> list[DataFrame]:
    """Split a table into consecutive loads of similar size for a backfill. ``order_col`` must be numeric and non-null."""
    order_col = as_column(order_col)
    if num_loads == 1:
        return [df]
    boundaries = df.agg(
        percentile_approx(order_col, [i / num_loads for i in range(1, num_loads)], 100)
    ).first()[0]
    return [
        df.filter(
            (lit(True) if low is None else order_col > low)
            & (lit(True) if high is None else order_col <= high)
        )
        for low, high in pairwise([None, *(boundaries or [0] * (num_loads - 1)), None])
    ]


class CleanTable:
    """The clean bookings table, maintained incrementally from loads of the raw log.

    A late-arriving row can supersede an earlier duplicate, shorten the gap to the rider's next booking or turn a
    single-use pickup into a repeated one. So only three kinds of rider-days are revalidated: those in the load, the
    next active day after each, and the day of a pickup that switches between single-use and repeated. The rest of a
    rider's history is untouched regardless of its length, and only inserted, updated or deleted rows are written.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.history = AppendTable(
            spark, f"{path}/history", _PARSED_BOOKINGS_SCHEMA, times=["ts"]
        )
        self.calendar = _ActiveDayIndex(spark, f"{path}/days", "number")
        self.pickups = KeyedTable(
            spark, f"{path}/pickups", _PICKUP_COUNTS_SCHEMA, key=["number", *PICKUP]
        )
        self.table = KeyedTable(
            spark, f"{path}/clean", CLEAN_BOOKINGS, key=["number", "ts"], times=["ts"]
        )

    def apply(self, load: DataFrame, load_no: int) -> None:
        """Merge a load of raw bookings into the table. The load must return the same rows on every read."""
        if self.table.has_batch(load_no):
            return
        with session_setting(
            load.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
        ):
            self._merge(load, load_no)

    def read(self) -> DataFrame:
        """Return the clean bookings from all committed loads."""
        return self.table.read()

    def _merge(self, load: DataFrame, load_no: int) -> None:
        with working_tables(
            load.sparkSession, "load", free_shuffles=False
        ) as materialize:
            load_days, load_day_stats = self._record(load, load_no, materialize)
            existing = materialize(
                self.history.read_days(load_days, load_no, load_day_stats)
            )
            current = materialize(
                _select_valid_bookings(existing.union(self.history.read_batch(load_no)))
            )
            self.calendar.update(
                load_days, _get_active_days(current, "number"), load_no
            )
            pickup_change_days = self._recount_pickups(
                _select_valid_bookings(existing), current, load_no, materialize
            )

            related_days = self.calendar.beside(load_days, pickup_change_days, load_no)
            context_days, day_stats = _materialize_with_metrics(
                materialize,
                related_days,
                nearby=day_stats_agg(),
                stale=day_stats_agg(col("is_stale")),
            )
            context_bookings = materialize(
                _select_valid_bookings(
                    self.history.read_days(
                        context_days.drop("is_stale"), load_no, day_stats.nearby
                    )
                )
            )
            stale_days = context_days.filter("is_stale").drop("is_stale")
            single_use_pickups = self._lone_pickups(
                context_bookings, stale_days, load_no, materialize
            )
            # Read separately: the load's days are numerous but clustered, while the stale days are few but scattered.
            outdated = self.table.read_days(load_days, load_no, load_day_stats)
            outdated = outdated.union(
                self.table.read_days(stale_days, load_no, day_stats.stale)
            )
            self.table.replace(
                outdated,
                self._accepted(
                    with_gaps(current.union(context_bookings)),
                    context_days,
                    single_use_pickups,
                ),
                load_no,
            )

    def _record(
        self, load: DataFrame, load_no: int, materialize: Materializer
    ) -> tuple[DataFrame, Row]:
        """Append the load to the history, and return its rider-days and their ``day_stats_agg`` statistics.

        A single row count per rider-day both finds those days and detects skew. A load that was
        interrupted after this step resumes from the rows it already stored.
        """
        parsed = cleaning.parse_log(conform_to_schema(load, RAW_BOOKINGS))
        if self.history.has_batch(load_no):
            parsed = self.history.read_batch(load_no)
        counts = (
            _drop_unparseable(parsed.select("number", "ts"))
            .groupBy("number", day_number("ts").alias("day"))
            .count()
        )
        load_days, metrics = _materialize_with_metrics(
            materialize, counts, extent=day_stats_agg(), busiest=F.max("count")
        )
        self.history.append(
            _deduplicate_if_skewed(_drop_unparseable(parsed), metrics.busiest or 0),
            load_no,
        )
        return load_days.drop("count"), metrics.extent

    def _recount_pickups(
        self, old: DataFrame, new: DataFrame, load_no: int, materialize: Materializer
    ) -> DataFrame:
        """Update pickup counts from ``old`` to ``new`` bookings. Return rider-days whose stored pickup was or is now single-use."""
        key = self.pickups.key
        signed = old.withColumn("sign", lit(-1)).union(new.withColumn("sign", lit(1)))
        delta_aggs = F.sum("sign").alias("more"), F.sum(
            col("sign") * day_number("ts")
        ).alias("days")
        deltas, delta_metrics = _materialize_with_metrics(
            materialize, signed.groupBy(*key).agg(*delta_aggs), rows=count("*")
        )
        changed_keys = Lookup.of_counted(deltas.select(*key), key, delta_metrics.rows)
        stored, stored_metrics = _materialize_with_metrics(
            materialize, self.pickups.read(load_no, among=changed_keys), rows=count("*")
        )
        joined = (
            Lookup.of_counted(stored, key, stored_metrics.rows)
            .join(deltas, how="left")
            .fillna(0, ["uses", "day_sum"])
        )
        self.pickups.upsert(
            joined.selectExpr(*key, "uses + more AS uses", "day_sum + days AS day_sum"),
            load_no,
        )
        now_single_use = (
            deltas.filter("more < 0").join(stored, key).filter("uses + more = 1")
        )
        previously_single_use = stored.filter("uses = 1").selectExpr(
            "number", "day_sum AS day"
        )
        return previously_single_use.union(
            now_single_use.selectExpr("number", "day_sum + days")
        )

    def _lone_pickups(
        self,
        context_bookings: DataFrame,
        stale_days: DataFrame,
        load_no: int,
        materialize: Materializer,
    ) -> DataFrame:
        """Collect single-use pickups per rider-day, from those just recounted and ``context_bookings`` on ``stale_days``."""
        key = self.pickups.key
        stale_bookings = context_bookings.withColumn("day", day_number("ts")).join(
            stale_days, _RIDER_DAY_KEY, "left_semi"
        )
        lookup_keys, metrics = _materialize_with_metrics(
            materialize, stale_bookings.select(*key).distinct(), rows=count("*")
        )
        stored_counts = self.pickups.read(
            among=Lookup.of_counted(lookup_keys, key, metrics.rows)
        )
        single_use_pickups = (
            self.pickups.read_batch(load_no)
            .union(stored_counts)
            .filter("uses = 1")
            .withColumnRenamed("day_sum", "day")
        )
        return single_use_pickups.groupBy(*_RIDER_DAY_KEY).agg(
            collect_list(struct(*PICKUP)).alias("lone")
        )

    def _accepted(
        self,
        bookings: DataFrame,
        context_days: DataFrame,
        single_use_pickups: DataFrame,
    ) -> DataFrame:
        """Return the accepted requests among bookings with gap columns, excluding ``context_days`` that are not stale.

        Computing the gaps already partitioned the bookings by rider and day, so these joins do not shuffle them. Retries
        are dropped regardless of pickup, which leaves few bookings per day to look up in ``single_use_pickups``.
        """
        non_retries = bookings.filter(
            ~cleaning.build_rule_conditions(self.rules)["retry"]
        ).withColumnRenamed("booking_day", "day")
        candidates = (
            non_retries.join(context_days, _RIDER_DAY_KEY, "left")
            .filter("is_stale IS NOT FALSE")
            .join(single_use_pickups, _RIDER_DAY_KEY, "left")
        )
        is_repeated = ~array_contains("lone", struct(*PICKUP)).eqNullSafe(True)
        return cleaning.select_accepted(
            cleaning.apply_rules(
                candidates.withColumn("repeated_pickup", is_repeated), self.rules
            )
        )


class FeatureTable:
    """The feature table, maintained incrementally from loads of the demand history.

    A new row or a changed count affects the features of that row and of the few rows after it. Only those
    rows are written. Finding them reads only the days in the load plus, on either side, one active day of the
    zone for each row of feature lookback, regardless of the gaps between those days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rolling_window: int = features.ROLLING_WINDOW,
    ) -> None:
        self.rolling_window = rolling_window
        self.history = AppendTable(spark, f"{path}/history", DEMAND_LOADS, times=["ts"])
        self.calendar = _ActiveDayIndex(spark, f"{path}/days", ZONE)
        self.table = KeyedTable(
            spark,
            f"{path}/features",
            features.FEATURE_TABLE_SCHEMA,
            key=ZONE_SLOT,
            times=["ts"],
        )

    def apply(self, load: DataFrame, load_no: int) -> None:
        """Merge a load of demand rows into the table."""
        if self.table.has_batch(load_no):
            return
        self.history.append(
            keep_first(conform_to_schema(load, DEMAND_LOADS), ZONE_SLOT), load_no
        )
        incoming = self.history.read_batch(load_no)
        lookback = features.warm_up_rows(self.rolling_window)
        load_days = _get_active_days(incoming, ZONE)
        self.calendar.update(load_days, load_days, load_no)

        with working_tables(
            load.sparkSession, "load", free_shuffles=False
        ) as materialize:
            days_to_read = materialize(
                self.calendar.widen(
                    load_days, load_no, earlier=lookback, later=lookback
                )
            )
            existing = self.history.read_days(days_to_read, before=load_no).withColumn(
                "known_seq", col("row_seq")
            )
            demand = keep_first(
                existing.unionByName(incoming, allowMissingColumns=True),
                ZONE_SLOT,
                known_count=min_by(features.LABEL, "known_seq"),
            )
            is_changed = ~col(features.LABEL).eqNullSafe(col("known_count"))
            affected = (
                features.with_features(demand, self.rolling_window)
                .withColumn(
                    "is_affected",
                    F.max(is_changed).over(
                        features.zone_time_window().rowsBetween(-lookback, 0)
                    ),
                )
                .filter(col("is_affected") & features.has_all_features())
            )
            self.table.upsert(features.to_feature_table(affected), load_no)

    def read(self) -> DataFrame:
        """Return the feature rows from all committed loads."""
        return self.table.read()


class _ActiveDayIndex:
    """An index with one row per entity (rider or zone) listing its active days. Row size is bounded by the date range."""

    def __init__(self, spark: SparkSession, path: str, entity_col: str) -> None:
        self.owner = entity_col
        self.table = KeyedTable(
            spark,
            path,
            schema_of(**{entity_col: LONG}, days=ArrayType(LONG)),
            key=[entity_col],
        )

    def update(
        self, load_days: DataFrame, active_days: DataFrame, load_no: int
    ) -> None:
        """Update the index so that, among ``load_days``, exactly ``active_days`` are marked active."""
        stored = self._unfolded(
            self.table.read(load_no, among=Lookup.of_keys(load_days, [self.owner]))
        )
        tagged = stored.withColumn("kind", lit(0)).union(
            load_days.withColumn("kind", lit(1))
        )
        tagged = tagged.union(active_days.withColumn("kind", lit(2)))
        stored_set, load_set, active_set = (
            collect_set(when(col("kind") == kind, col("day"))) for kind in range(3)
        )
        days = array_union(array_except(stored_set, load_set), active_set)
        self.table.upsert(tagged.groupBy(self.owner).agg(days.alias("days")), load_no)

    def widen(
        self, days: DataFrame, load_no: int, earlier: int = 0, later: int = 0
    ) -> DataFrame:
        """Extend ``days`` by ``earlier`` preceding and ``later`` following active days, for entities in the load."""
        active_days = self._unfolded(self.table.read_batch(load_no))
        tagged = days.withColumn("is_given", lit(True)).union(
            active_days.withColumn("is_given", lit(False))
        )
        window = (
            Window.partitionBy(self.owner).orderBy("day").rowsBetween(-later, earlier)
        )
        by_day = tagged.repartition(self.owner).groupBy(self.owner, "day")
        return (
            by_day.agg(F.max(F.max("is_given")).over(window).alias("is_near"))
            .filter("is_near")
            .drop("is_near")
        )

    def beside(
        self, load_days: DataFrame, changed_days: DataFrame, load_no: int
    ) -> DataFrame:
        """Return the days outside ``load_days`` that are needed to revalidate the entities in the load.

        A day ``is_stale`` if it is in ``changed_days`` or follows a load day. The rest precede a stale day or a load day.
        The result is empty for the first load, which already covers every day.
        """
        if load_no == 0:
            return load_days.withColumn("is_stale", lit(False)).limit(0)
        day_sources = (
            self._unfolded(self.table.read_batch(load_no)),
            changed_days,
            load_days,
        )
        tagged = reduce(
            DataFrame.union,
            (
                days.withColumn("kind", lit(kind))
                for kind, days in enumerate(day_sources)
            ),
        )
        by_day = (
            tagged.repartition(self.owner)
            .groupBy(self.owner, "day")
            .agg(F.max("kind").alias("kind"))
        )
        window = Window.partitionBy(self.owner).orderBy("day")
        flagged = by_day.withColumn(
            "is_stale", (col("kind") > 0) | (lag("kind", 1, 0).over(window) == 2)
        )
        flagged = flagged.withColumn("precedes", lead("is_stale").over(window))
        return flagged.filter("kind < 2 AND (is_stale OR precedes)").select(
            self.owner, "day", "is_stale"
        )

    def _unfolded(self, df: DataFrame) -> DataFrame:
        return df.select(self.owner, explode("days").alias("day"))


def _get_active_days(df: DataFrame, entity_col: str) -> DataFrame:
    return df.select(entity_col, day_number("ts").alias("day")).distinct()


def _filter_by_rider_days(bookings: DataFrame, days: DataFrame) -> DataFrame:
    return bookings.join(
        days.withColumnRenamed("day", "booking_day"),
        ["number", "booking_day"],
        "left_semi",
    )


def _materialize_with_metrics(
    materialize: Materializer, df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize the DataFrame and compute the aggregates during the write, avoiding a second scan."""
    observation = Observation()
    stored = materialize(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return stored, Row(**observation.get)


def _drop_unparseable(parsed: DataFrame) -> DataFrame:
    return fence(parsed).dropna(subset=["ts", "number"])


def _deduplicate_if_skewed(parsed: DataFrame, max_rider_day_rows: int) -> DataFrame:
    """Deduplicate only if a rider-day is oversized. This adds a shuffle, but duplicates are combined map-side first."""
    return (
        keep_last(parsed, cleaning.DEDUP_KEY)
        if max_rider_day_rows > DAY_SECONDS
        else parsed
    )


def _select_valid_bookings(parsed: DataFrame) -> DataFrame:
    """Return valid, deduplicated bookings, colocated by rider-day for better compression and map-side aggregation."""
    by_day = parsed.withColumn("day", day_number("ts")).repartition(*_RIDER_DAY_KEY)
    return cleaning.filter_valid_bookings(
        cleaning.deduplicate_bookings(by_day, within=["day"])
    ).sortWithinPartitions("number", "ts")

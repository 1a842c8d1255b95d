"""Helpers for building small test tables and files."""

import gzip
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.plans.stages import StageCheck
from slotcast.settings import SLOT

HOME = (12.97, 77.59)
OFFICE = (12.93, 77.62)
STATION = (12.98, 77.57)
MARKET = (13.01, 77.55)
AIRPORT = (13.1, 77.7)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def booking(
    row_seq: int,
    ts: str | None,
    number: str | None,
    pickup: tuple = HOME,
    drop: tuple = AIRPORT,
) -> tuple:
    """Build a raw booking row. If ``ts`` is only a time of day, the date defaults to 2021-03-26."""
    return (
        row_seq,
        f"2021-03-26 {ts}" if ts and len(ts) == 8 else ts,
        number,
        *pickup,
        *drop,
    )


def demand_series(zone: int, start: str, counts: Iterable[int | None]) -> list[tuple]:
    """Build (zone, slot, count) rows for consecutive slots, skipping slots whose count is None."""
    return [
        (zone, at(start) + offset * SLOT, count)
        for offset, count in enumerate(counts)
        if count is not None
    ]


def numbered(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    """Prepend a sequential ``row_seq`` to each row."""
    return [(row_seq, *row) for row_seq, row in enumerate(rows, start)]


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def write_parquet(rows: Iterable[Sequence], schema: StructType, path: Path) -> str:
    """Write the rows as a Parquet file and return its path."""
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_columns).orderBy(*selected_columns).collect()
    ]


def write_gzip(path: Path, *lines: str, line_break: str = "\n") -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(line_break.join(lines).encode()))


def read_gzip_lines(path: Path) -> list[str]:
    return gzip.decompress(path.read_bytes()).decode().splitlines()


def interrupt_after_stage(target_stage: str) -> StageCheck:
    """Return a stage check that interrupts the run after ``target_stage`` has written its output."""

    def check(stage: str) -> None:
        if stage == target_stage:
            raise InterruptedError

    return check

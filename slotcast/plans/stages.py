"""Stage checkpointing for long jobs, so that an interrupted run can resume where it stopped."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from slotcast.plans.results import log
from slotcast.sources.storage import Folder, fingerprint
from slotcast.sources.tables import write_table

# Called with a stage's name after its output is written and before it is marked complete. Raising aborts the run.
StageCheck = Callable[[str], None]


class StageRunner:
    """Runs and checkpoints a job's stages in subdirectories of ``path``. Stages must always run in the same order.

    A stage from an earlier run is reused only if it was marked complete, its output still exists, and both
    its settings and the upstream stage's run ID are unchanged. The first stage uses a fingerprint of the
    input files in place of an upstream run ID.

    Attributes:
        reused: for each stage so far, whether its output was reused from an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_path: str,
        check: StageCheck | None = None,
    ) -> None:
        self.reused: dict[str, bool] = {}
        self._folder = Folder(spark, path)
        self._check = check
        self._upstream = fingerprint(spark, input_path)

    def run(
        self, name: str, write_output: Callable[[str], Any], settings: Any = None
    ) -> str:
        """Call ``write_output`` with the stage's path, unless its checkpoint can be reused. Return the path."""
        path = f"{self._folder.path}/{name}"
        cache_key = f"{self._upstream} {settings!r}"
        marker = self._read_mark(name)
        self.reused[name] = marker.get("basis") == cache_key and name in self._folder
        if not self.reused[name]:
            self._write_mark(name, {})
            write_output(path)
            if self._check:
                self._check(name)
            self._write_mark(
                name, marker := {"basis": cache_key, "run": uuid.uuid4().hex}
            )
        log.info("stage %s %s", name, "taken over" if self.reused[name] else "finished")
        self._upstream = marker["run"]
        return path

    def store(self, name: str, df: DataFrame, settings: Any = None) -> DataFrame:
        """Run a stage that writes ``df``, and read its output back with the same schema."""
        path = self.run(name, lambda stage_path: write_table(df, stage_path), settings)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _read_mark(self, name: str) -> dict[str, str]:
        try:
            return (
                self._folder.read_json(f"_{name}.json")
                if f"_{name}.json" in self._folder
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def _write_mark(self, name: str, marker: dict[str, str]) -> None:
        self._folder.write_json(f"_{name}.json", marker)

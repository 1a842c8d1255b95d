"""Job results and reporting."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from slotcast.sources.storage import Folder

# Spark's readers ignore files whose names begin with an underscore.
REPORT_FILE = "_report.json"

log = logging.getLogger("slotcast")


@dataclass(frozen=True)
class JobResult:
    """A job's output ``table`` and its ``report`` of counts, errors and settings."""

    table: DataFrame
    report: dict[str, Any]


def finalize_job(
    table: DataFrame, output_path: str, report: dict[str, Any]
) -> JobResult:
    """Log the report, write it to the output directory and return the job result."""
    log.info("%s: %s", output_path, json.dumps(report, default=str))
    Folder(table.sparkSession, output_path).write_json(REPORT_FILE, report)
    return JobResult(table, report)

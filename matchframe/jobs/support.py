"""Shared job helpers for loading JSON parameters and reporting skipped inputs."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ParameterSource = Mapping[str, Any] | str | Path


class Parameters(dict):
    """Job parameters. Indexing a missing key raises a ``ValueError`` that names it."""

    @classmethod
    def load(cls, source: ParameterSource) -> Parameters:
        """Load parameters from a mapping or the path of a local JSON file."""
        return cls(
            source
            if isinstance(source, Mapping)
            else json.loads(Path(source).read_text(encoding="utf-8"))
        )

    def __missing__(self, name: str) -> Any:
        raise ValueError(
            f"The job parameter {name!r} is missing; given were {sorted(self)}"
        )

    @property
    def single_file(self) -> bool:
        return self.get("singleFile", True)


def write_report(issues: DataFrame, report_path: str, message_template: str) -> int:
    """Write ``issues`` as JSON Lines and return the row count. If nonzero, log it using ``message_template``."""
    observation = Observation()
    issues.hint("rebalance").observe(observation, F.count("*").alias("n")).write.json(
        report_path, mode="overwrite"
    )
    if count := observation.get["n"]:
        log.warning("%s; they are listed in %s", message_template % count, report_path)
    return count


def report_skipped(skipped: DataFrame, output_path: str, description: str) -> None:
    """Log the number of skipped inputs and write them as JSON Lines to ``_skipped`` under ``output_path``."""
    write_report(skipped, f"{output_path}/_skipped", f"Skipped %d {description}")

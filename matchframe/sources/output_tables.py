"""Incremental Parquet outputs that can resume after an interruption at any point.

Each step (a month, a load, a micro-batch) writes its data files first and a commit marker last. Readers see only
committed steps. On a rerun, a committed step is skipped if its input is unchanged, and an uncommitted one is retried.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchframe.runtime import literal_rows, store
from matchframe.sources.files import (
    OwnedFolder,
    exists,
    list_names,
    read_marker,
    write_marker,
)

# Separates the step name from the sequence number in every marker after the first.
_MARKER_SEPARATOR = "~"


def rows_digest(*columns: str) -> Column:
    """Aggregate ``columns`` into a checksum that detects inserts, deletes and updates but ignores row order."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))
    )


def compute_digest(frame: DataFrame) -> str:
    """Compute the :func:`rows_digest` of an entire DataFrame."""
    return frame.agg(rows_digest(*frame.columns)).first()[0]


@dataclass(frozen=True)
class Progress:
    """Tracks the committed steps of the job writing to ``path``. A step's markers alternately commit and reopen it."""

    spark: SparkSession
    path: str

    def finished(self) -> list[str]:
        """Return the names of the committed steps."""
        marker_counts = Counter(
            name.partition(_MARKER_SEPARATOR)[0]
            for name in list_names(self.spark, self._folder)
        )
        return [
            step for step, marker_count in marker_counts.items() if marker_count % 2
        ]

    def is_finished(self, step: object, fingerprint: str = "") -> bool:
        """Return whether ``step`` is committed for the input and settings identified by ``fingerprint``."""
        marker_count = self._markers(step)
        return (
            marker_count % 2 == 1
            and read_marker(
                self.spark, self._folder, _marker_name(step, marker_count - 1)
            )
            == fingerprint
        )

    def once(
        self, step: object, action: Callable[[], None], fingerprint: str = ""
    ) -> None:
        """Run ``action`` and commit ``step``, unless it is already committed with this ``fingerprint``."""
        if self.is_finished(step, fingerprint):
            return
        if (marker_count := self._markers(step)) % 2:
            write_marker(self.spark, self._folder, _marker_name(step, marker_count))
        action()
        write_marker(
            self.spark,
            self._folder,
            _marker_name(step, marker_count + marker_count % 2),
            fingerprint,
        )

    @property
    def _folder(self) -> str:
        return f"{self.path}/_finished"

    def _markers(self, step: object) -> int:
        return next(
            seq_no
            for seq_no in count()
            if not exists(self.spark, f"{self._folder}/{_marker_name(step, seq_no)}")
        )


def _marker_name(step: object, seq_no: int) -> str:
    return f"{step}{_MARKER_SEPARATOR}{seq_no}" if seq_no else str(step)


@dataclass(frozen=True)
class AppendTable:
    """A table that appends one partition per step. The last column of ``schema`` holds the step.

    ``folder_per`` names an optional column that sub-partitions each step, allowing partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    folder_per: str | None = None

    @property
    def progress(self) -> Progress:
        return Progress(self.spark, self.path)

    def steps(self) -> list[str]:
        """Return the steps whose partitions are committed."""
        return self.progress.finished()

    def append(
        self, step: object, rows: Callable[[], DataFrame], fingerprint: str = ""
    ) -> None:
        """Write the partition for ``step``. If already committed with this ``fingerprint``, ``rows`` is not called."""
        self.progress.once(
            step,
            lambda: rows().write.parquet(
                self._folder(step), "overwrite", self.folder_per
            ),
            fingerprint,
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed steps."""
        partition_paths = [self._folder(step) for step in self.steps()]
        if not partition_paths:
            return literal_rows(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def _folder(self, step: object) -> str:
        return f"{self.path}/{DataType.fromDDL(self.schema).names[-1]}={step}"


@dataclass(frozen=True)
class MergeTable:
    """A versioned table updated once per step. The latest marker in ``_versions`` is the manifest of active folders.

    Folders written by this instance are deleted once the two latest versions no longer reference them, which gives
    readers a grace period of one step.
    """

    spark: SparkSession
    path: str
    schema: str
    _own: dict[str, OwnedFolder] = field(default_factory=dict, init=False, repr=False)

    def steps(self) -> list[str]:
        """Return the merged steps in commit order."""
        return [
            name.split("-", 1)[1]
            for name in list_names(self.spark, f"{self.path}/_versions")
        ]

    def read(self) -> DataFrame:
        """Read the stored rows as of the last committed step."""
        return self._read(self._folders(self.steps()))

    def merge(
        self,
        step: object,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the table with ``combine(stored rows, changes)``, unless ``step`` is already merged."""
        if str(step) not in (steps := self.steps()):
            self._commit(
                steps, step, {}, combine(self._read(self._folders(steps)), changes)
            )

    def add(
        self,
        step: object,
        changes: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append ``changes``, which may supersede older rows; ``compact(read())`` gives the table (merge-on-read).

        ``compact`` drops superseded rows and must be safe on any subset of the rows. The latest folders are compacted
        with the changes only while they are of similar size, so a row is rewritten a logarithmic number of times.
        """
        if str(step) in (steps := self.steps()):
            return
        incoming = store(changes)
        retained_folders = self._folders(steps)
        folders_to_compact = {}
        while retained_folders and next(reversed(retained_folders.values())) <= 2 * (
            incoming.rows + sum(folders_to_compact.values())
        ):
            folders_to_compact.update([retained_folders.popitem()])
        self._commit(
            steps,
            step,
            retained_folders,
            compact(self._read(folders_to_compact).unionByName(incoming.frame)).hint(
                "rebalance"
            ),
        )

    def _commit(
        self,
        steps: list[str],
        step: object,
        retained_folders: dict[str, int],
        rows: DataFrame,
    ) -> None:
        folder = OwnedFolder(self.spark, self.path)
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(folder.path)
        self._own[folder.name] = folder
        manifest = retained_folders | {folder.name: observation.get["rows"]}
        write_marker(
            self.spark,
            f"{self.path}/_versions",
            f"{len(steps):010}-{step}",
            json.dumps(manifest),
        )
        for name in self._own.keys() - manifest - self._folders(steps).keys():
            self._own.pop(name).remove()

    def _folders(self, steps: list[str]) -> dict[str, int]:
        """Return the active folders after ``steps``, oldest first, with their row counts."""
        if not steps:
            return {}
        return json.loads(
            read_marker(
                self.spark,
                f"{self.path}/_versions",
                f"{len(steps) - 1:010}-{steps[-1]}",
            )
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self.path}/{name}" for name in folders]):
            return literal_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

"""Size limits for tuning physical plans. None of them changes the result of an exact operator.

Each is a regular Spark setting, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in bytes, of a table to broadcast.
BROADCAST_BYTES = Setting("spark.matchframe.broadcastBytes", 32 * 1024 * 1024)

# Skew thresholds: a join key with more rows or row pairs than this is split across several tasks.
TASK_ROWS = Setting("spark.matchframe.taskRows", 500_000)
TASK_PAIRS = Setting("spark.matchframe.taskPairs", 16_000_000)

# Keys per side of a scoring tile.
TILE_KEYS = Setting("spark.matchframe.tileKeys", 2048)

# Keys per side of a tile in a threshold join, where a sketch prunes nearly all pairs.
BLOCK_KEYS = Setting("spark.matchframe.blockKeys", 16_384)

# Keys per side of a tile in a best-match search between two large inputs, where prefilters prune nearly all pairs.
SCAN_KEYS = Setting("spark.matchframe.scanKeys", 262_144)

# Number of key comparisons that cost about as much as shuffling one row; determines when to split a block.
COMPARISONS_PER_ROW = Setting("spark.matchframe.comparisonsPerRow", 2000)

# Maximum number of graph edges that one task holds in memory.
TASK_EDGES = Setting("spark.matchframe.taskEdges", 500_000)

"""A persisted, append-only crosswalk of similar names, updated incrementally as either system adds rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.balance import unseen
from matchframe.operators.similarity_join import similar_keys, incremental_join_inputs
from matchframe.sources.output_tables import AppendTable

_NAMES_SCHEMA = "is_legacy boolean, key string, first_load int"
_PAIRS_SCHEMA = "col_name string, hive_field string, score double, first_load int"


class StoredCrosswalk:
    """All legacy/platform name pairs that meet an edit score threshold, with the load that introduced each."""

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        self._threshold = threshold
        self._names = AppendTable(spark, f"{path}/names", _NAMES_SCHEMA)
        self._pairs = AppendTable(spark, f"{path}/pairs", _PAIRS_SCHEMA)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def apply_load(self, load_id: int, extract: DataFrame, catalog: DataFrame) -> None:
        """Append the pairs that involve a new name. Reapplying a load is a no-op."""
        self._pair_up_pending_loads()
        self._names.append(load_id, lambda: self._unseen_names(extract, catalog))
        self._pair_up_pending_loads()

    def _unseen_names(self, extract: DataFrame, catalog: DataFrame) -> DataFrame:
        names = extract.select(F.lit(True), "col_name").union(
            catalog.select(F.lit(False), "hive_field")
        )
        distinct_names = names.toDF("is_legacy", "key").dropna().distinct()
        return unseen(distinct_names, self._names.read(), ["is_legacy", "key"])

    def _pair_up_pending_loads(self) -> None:
        for load_id in set(self._names.steps()) - set(self._pairs.steps()):
            self._pairs.append(load_id, lambda: self._new_pairs(int(load_id)))

    def _new_pairs(self, load_id: int) -> DataFrame:
        sides = incremental_join_inputs(
            self._names.read(), F.col("is_legacy"), F.col("first_load") == load_id
        )
        pairs = similar_keys(
            *(side.select("part", "key") for side in sides), self._threshold, ["part"]
        )
        return pairs.select("left_key", "right_key", "score").toDF(
            "col_name", "hive_field", "score"
        )

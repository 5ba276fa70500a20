from pyspark.sql import functions as F

from matchframe import settings
from matchframe.learning import meanings
from matchframe.operators.balance import balanced_join
from matchframe.runtime import literal_rows, session_setting, store
from tests.support import assert_rows


def test_skewed_term_is_aggregated_in_bounded_partitions(spark, monkeypatch):
    max_partition_sizes = []

    def spy_balanced_join(*args):
        joined_df = balanced_join(*args)
        if "found_weight" in joined_df.columns:
            partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("found_weight").alias("pairs")
            )
            max_partition_sizes.append(
                partition_sizes_df.agg(F.max("pairs")).first()[0]
            )
        return joined_df

    monkeypatch.setattr(meanings, "balanced_join", spy_balanced_join)
    queries_df, targets_df = (
        spark.range(size).selectExpr("concat('code_', id) AS name")
        for size in (20, 2000)
    )
    glossary = store(
        literal_rows(spark, [("cd", "code")], "word string, meaning string")
    )
    with session_setting(spark, settings.TASK_ROWS.key, 2000):
        actual = meanings.search_by_meaning(queries_df, targets_df, glossary, 1)
    assert_rows(
        actual, [(f"code_{n}", 1, f"code_{n}", 1.0, f"{n} code") for n in range(20)]
    )
    assert max_partition_sizes[0] <= 2 * 2000

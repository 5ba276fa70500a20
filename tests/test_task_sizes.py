"""Test that larger inputs produce more tasks rather than larger ones, even for highly compressible rows."""

import random

import pytest
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators import assignment
from matchframe.operators.balance import balanced_join
from matchframe.operators.graph import connected_components
from matchframe.runtime import literal_rows, session_setting
from tests.support import assert_rows

TASK_ROWS = 1000
PAIR_SCHEMA = "left_key string, right_key string, score double"


@pytest.fixture
def rows(spark):
    """Lower the task size and broadcast limits, and yield a row count that requires three tasks per core."""
    with (
        session_setting(spark, settings.TASK_ROWS.key, TASK_ROWS),
        session_setting(spark, settings.TASK_EDGES.key, TASK_ROWS),
        session_setting(spark, settings.BROADCAST_BYTES.key, 0),
    ):
        yield 3 * TASK_ROWS * spark.sparkContext.defaultParallelism


@pytest.fixture
def stored_per_task(spark, monkeypatch):
    """Record the row count of the largest partition in each checkpoint."""
    dataframe_cls = type(spark.range(0))
    max_row_counts = []
    checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = checkpoint(df)
        max_row_counts.append(max_partition_rows(checkpointed_df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return max_row_counts


def max_partition_rows(df):
    return max(
        (size for _, size in df.groupBy(F.spark_partition_id()).count().collect()),
        default=0,
    )


def make_competing_pairs(count):
    """Generate pairs that form one connected component with many tied scores, sorted by descending score."""
    rng = random.Random(4)
    pairs = [
        (f"l{n // 100}", f"r{n % 100}", float(rng.randrange(9) - n % 100))
        for n in range(count)
    ]
    return sorted(pairs, key=lambda pair: (-pair[2], pair))


def test_approx_top_pairs_returns_task_sized_prefix_of_ranking(spark):
    pairs = make_competing_pairs(20_000)
    top_pairs_df = assignment._approx_top_pairs(
        literal_rows(spark, pairs, PAIR_SCHEMA).repartition(20), TASK_ROWS
    )
    assert TASK_ROWS / 2 <= (count := top_pairs_df.count()) <= 2 * TASK_ROWS
    assert_rows(top_pairs_df, pairs[:count])


def test_hot_key_pairs_are_ranked_in_bounded_tasks(spark, rows, monkeypatch):
    max_row_counts = []
    first_per_group = assignment.first_per_group

    def spy_first_per_group(df, group_by, order_by):
        max_row_counts.append(max_partition_rows(df))
        return first_per_group(df, group_by, order_by)

    monkeypatch.setattr(assignment, "first_per_group", spy_first_per_group)
    pairs_df = spark.range(rows).selectExpr(
        "'hub' AS left_key", "string(id) AS right_key", "double(id) AS score"
    )
    assert_rows(assignment.mutual_best(pairs_df), [("hub", str(rows - 1), rows - 1.0)])
    assert max(max_row_counts) <= 2 * TASK_ROWS


def test_connected_components_runs_in_bounded_tasks(spark, rows, stored_per_task):
    labelled_df = connected_components(
        spark.range(rows, numPartitions=rows // TASK_ROWS).selectExpr("id", "id % 3")
    )
    components_df = labelled_df.groupBy("component").agg(
        F.collect_set(F.col("node") % 3), F.count("*")
    )
    assert_rows(
        components_df.drop("component"), [([hub], rows // 3) for hub in range(3)]
    )
    assert max(stored_per_task) <= 2 * TASK_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("heavy", [0, TASK_ROWS + 2], ids=["even keys", "a heavy key"])
def test_shuffle_joins_run_in_bounded_tasks(spark, rows, how, heavy):
    left_df = spark.range(rows).selectExpr("id", f"if(id < {heavy}, 1, id) AS key")
    right_filter = "id % 10 = 0" if how == "left_anti" else "id % 10 != 0"
    joined_df = balanced_join(
        left_df, spark.range(rows).filter(right_filter).toDF("key"), ["key"], how
    )
    assert_rows(
        joined_df.select("id"),
        [(n,) for n in range(rows) if how == "left" or n < heavy or n % 10],
    )
    assert max_partition_rows(joined_df) <= 2 * TASK_ROWS

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchframe.operators import shape
from matchframe.operators.balance import balanced_join
from matchframe.operators.numbering import with_group_row_numbers
from matchframe.runtime import literal_rows, shared_folder, store
from tests.support import assert_rows, get_executed_plan


def test_empty_allowlist_keeps_all_rows(spark):
    names_df = literal_rows(spark, [("a",), ("A",), (None,)], "name string")
    assert (
        shape.filter_by_allowlist(names_df, "name", []).count()
        == shape.filter_by_allowlist(names_df, "name", None).count()
        == 3
    )
    assert_rows(
        shape.filter_by_allowlist(names_df, "name", ["a", "unknown", None]), [("a",)]
    )


def test_limit_applies_only_when_positive(spark):
    df = spark.range(10)
    assert [shape.limit_rows(df, limit).count() for limit in (-1, 0, None, 3, 99)] == [
        10,
        10,
        10,
        3,
        10,
    ]
    assert_rows(shape.limit_rows(df, 2, [F.desc("id")]), [(9,), (8,)])


def test_conformed_dataframes_union_by_name(spark):
    schema = DataType.fromDDL("area string, name string, note string")
    conformed_df = shape.conform_to_schema(
        spark.sql("SELECT 7 AS `Name (new) `"),
        schema,
        {"area": F.lit("one"), "name": "Name (new) "},
    )
    reordered_df = spark.sql("SELECT 'n' AS note, 'x' AS name, 'two' AS area")
    assert_rows(
        shape.union_all([conformed_df, reordered_df, reordered_df]),
        [("one", "7", None), ("two", "x", "n"), ("two", "x", "n")],
    )


def test_ranking_puts_nulls_last_and_top_rows_avoids_global_sort(spark):
    df = literal_rows(
        spark, [(1, None), (2, 50), (4, 90), (3, 90)], "id int, score int"
    )
    assert [row.id for row in shape.order_by_score(df).collect()] == [3, 4, 2, 1]
    assert [row.id for row in shape.top_rows(df, 2).collect()] == [3, 4]
    assert "TakeOrderedAndProject" in get_executed_plan(shape.top_rows(df, 2))
    assert shape.filter_by_threshold(df, 50).count() == 3


def test_group_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(300).selectExpr(
        "if(id < 200, 'hot', string(id % 7)) AS team", "-id AS doubt"
    )
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY doubt)"
    ).collect()
    assert_rows(with_group_row_numbers(df, ["team"], ["doubt"], "place"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_native_join(spark, any_limits, how):
    left_df = literal_rows(
        spark,
        [("hot", 0)] * 40 + [(None, 1)] * 30 + [("a", 2), ("alone", 3)],
        "k string, x int",
    )
    right_df = literal_rows(
        spark,
        [("hot", n % 5) for n in range(9)] + [("a", 1), (None, 2), ("b", 3)],
        "k string, y int",
    )
    assert_rows(
        balanced_join(left_df, right_df, ["k"], how),
        left_df.join(right_df, "k", how).collect(),
    )


def test_balanced_join_spreads_hot_key_without_broadcasting_large_side(
    spark, tiny_limits
):
    left_df = spark.range(6000).selectExpr("if(id % 2 = 0, -1, id) AS k", "id")
    joined_df = balanced_join(left_df, left_df.select("k").distinct(), ["k"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_counts = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("k = -1")
            .groupBy("task")
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        sum(count for _, count in partition_counts) == 3000
        and max(count for _, count in partition_counts) < 1000
    )


def test_store_collects_metrics_and_checkpoints_to_shared_folder(spark):
    stored = store(
        spark.range(10).selectExpr("repeat('x', 100) AS text"),
        longest="max(length(text))",
    )
    assert (stored.rows, stored.metrics, stored.is_small) == (
        10,
        {"longest": 100},
        True,
    ) and stored.size > 1000
    checkpoint_path = (
        stored.frame._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert checkpoint_path.startswith(shared_folder(spark))


def test_cluster_requires_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    shared_folder(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    assert checkpoint_dirs == ["hdfs:///shared"]

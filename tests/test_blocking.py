import random
import string

import pytest
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators import close_pairs
from matchframe.plans import crosswalk
from tests.support import assert_rows, write_column_name_tables

STEMS = [
    "".join(random.Random(seed).choices(string.ascii_uppercase, k=19))
    for seed in range(3000)
]
TASK_ROWS = 1500


@pytest.fixture
def copies_per_task(spark, monkeypatch):
    """Lower the limits to force block splitting and record each join's maximum replicated row count per task."""
    max_row_counts = []
    compare_in_tiles = close_pairs.compare_in_tiles

    def compare_in_tiles_spy(members_df, group_cols, _, comparison):
        max_row_counts.append(
            members_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return compare_in_tiles(members_df, group_cols, 0, comparison)

    monkeypatch.setattr(close_pairs, "compare_in_tiles", compare_in_tiles_spy)
    limits = {
        settings.TASK_ROWS: TASK_ROWS,
        settings.TASK_PAIRS: 100,
        settings.BLOCK_KEYS: 256,
        settings.COMPARISONS_PER_ROW: 1,
    }
    for setting, value in limits.items():
        spark.conf.set(setting.key, value)
    yield max_row_counts
    for setting in limits:
        spark.conf.unset(setting.key)


def test_task_sizing_accounts_for_rows_replicated_by_block_splitting(
    spark, tmp_path, copies_per_task
):
    legacy_names = [f"1{stem}" for stem in STEMS]
    platform_names = [f"{stem}2" for stem in STEMS]
    result_df = crosswalk.approx_fuzzy_join(
        spark, write_column_name_tables(tmp_path, legacy_names, platform_names)
    )
    assert_rows(
        result_df, [(a, b, 2, 90.0) for a, b in zip(legacy_names, platform_names)]
    )
    assert max(copies_per_task) <= 2 * TASK_ROWS


def test_assignment_candidate_generation_bounds_rows_per_task(
    spark, tmp_path, copies_per_task
):
    legacy_names = [f"1{stem}" for stem in STEMS]
    platform_names = [f"2{stem}" for stem in STEMS]
    competing_names = [f"{stem}3" for stem in STEMS[:50]]
    result_df = crosswalk.one_to_one_assignment(
        spark,
        write_column_name_tables(
            tmp_path, legacy_names, platform_names + competing_names
        ),
    )
    assert_rows(result_df, [(a, b, 95.0) for a, b in zip(legacy_names, platform_names)])
    assert max(copies_per_task) <= 2 * TASK_ROWS

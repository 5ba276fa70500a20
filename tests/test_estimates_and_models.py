"""Check approximate reports against their error bounds and evaluate model accuracy on held-out rows."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchframe.operators.best_match import best_targets
from matchframe.operators.join_size import estimate_join_sizes
from matchframe.operators.similarity_join import similar_keys
from matchframe.plans import crosswalk, learned, metastore_health, table_pairs
from tests import brute_force
from tests.support import assert_rows, read_table_rows, write_tables

CUTOFF_TIME = datetime(2024, 5, 1)


@pytest.fixture
def data(sample_root):
    return str(sample_root / "sf0.01")


def read_quality_report(output_dir):
    return json.loads(
        "".join(path.read_text() for path in Path(output_dir).glob("quality/part-*"))
    )


def test_approx_best_match_returns_exact_scores_and_near_optimal_matches(spark, data):
    legacy_df, platform_df = (
        df.select("key") for df in crosswalk.read_distinct_names(spark, data)
    )
    best_scores = dict(
        best_targets(legacy_df, platform_df.toDF("target"))
        .select("key", "score")
        .collect()
    )
    matches = crosswalk.approx_best_match(spark, data).collect()
    assert sorted(row.col_name for row in matches) == sorted(best_scores)
    assert all(
        score == brute_force.score(name, match) for name, match, score in matches
    )
    assert all(score == 100 for name, _, score in matches if best_scores[name] == 100)
    within_tolerance = [
        score >= best_scores[name] - 3
        for name, _, score in matches
        if best_scores[name] >= 80
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_progressive_sampling_estimates_join_sizes_within_tolerance(spark, data):
    name_dfs = crosswalk.read_distinct_names(spark, data)
    pairs = (
        similar_keys(*name_dfs, 50)
        .select("score", F.col("left_rows") * F.col("right_rows"))
        .collect()
    )
    estimates = dict(
        estimate_join_sizes(*name_dfs, [50, 70, 85], first_sample=300).collect()
    )
    assert estimates == pytest.approx(
        {t: sum(n for score, n in pairs if score >= t) for t in (50, 70, 85)}, rel=0.15
    )


def test_approx_name_profile_is_within_error_bounds(spark, tmp_path):
    names_by_db = {
        "large": [f"{'C' * (n % 40)}{n % 20_000}" for n in range(30_000)],
        "": ["id", "ID", "𠮷_nm"],
    }
    rows = [
        (len(db), line_no, db, "t", name, "int")
        for db in names_by_db
        for line_no, name in enumerate(names_by_db[db], 1)
    ]
    data_dir = write_tables(tmp_path, described_rows=rows + rows[:9])
    profiles = metastore_health.approx_name_profile(spark, data_dir).collect()
    assert len(profiles) == 2
    for db, column_count, distinct_count, *quantiles in profiles:
        lengths = pd.Series(map(len, names_by_db[db]))
        assert column_count == len(lengths) and distinct_count == pytest.approx(
            len(set(map(str.lower, names_by_db[db]))), rel=0.03
        )
        for probability, length in zip((0.5, 0.95), quantiles):
            assert (
                (lengths < length).mean() - 0.01
                <= probability
                <= (lengths <= length).mean() + 0.01
            )


def test_classifier_meets_holdout_auc_threshold_without_label_leakage(
    spark, data, tmp_path
):
    reviews = read_table_rows(data, "match_reviews")
    holdout_labels = {
        row["review_id"]: row["accepted"]
        for row in reviews
        if row["reviewed_at"] >= CUTOFF_TIME
    }
    predictions = learned.learned_match_classifier(
        spark, data, output_dir=str(tmp_path / "out")
    ).collect()
    assert sorted(row.review_id for row in predictions) == sorted(holdout_labels)
    pos_scores, neg_scores = (
        [
            row.probability
            for row in predictions
            if holdout_labels[row.review_id] is label
        ]
        for label in (True, False)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
    )
    assert auc >= 0.93 and read_quality_report(tmp_path / "out")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)

    flipped_reviews = [
        (
            {**row, "accepted": not row["accepted"]}
            if row["review_id"] in holdout_labels
            else row
        )
        for row in reviews
    ]
    rerun_df = learned.learned_match_classifier(
        spark, write_tables(tmp_path, match_reviews=flipped_reviews)
    )
    assert_rows(
        rerun_df.drop("probability"),
        [(row.review_id, row.predicted) for row in predictions],
    )


def test_classifier_returns_neutral_probability_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, match_reviews=[{"review_id": 1, "reviewed_at": CUTOFF_TIME}]
    )
    assert_rows(learned.learned_match_classifier(spark, data_dir), [(1, 0.5, True)])


def test_candidate_ranking_meets_top1_accuracy_threshold(spark, data):
    holdout_reviews = [
        row
        for row in read_table_rows(data, "match_reviews")
        if row["reviewed_at"] >= CUTOFF_TIME
    ]
    accepted_pairs = {
        (row["source_name"], row["target_name"])
        for row in holdout_reviews
        if row["accepted"]
    }
    hits_by_source = defaultdict(list)
    for source, target, rank in (
        learned.learned_candidate_ranking(spark, data).orderBy("place").collect()
    ):
        hits_by_source[source].append((source, target) in accepted_pairs)
        assert rank == len(hits_by_source[source])
    top1_hits = [
        hits[0] for hits in hits_by_source.values() if len(hits) > 1 and any(hits)
    ]
    assert len(top1_hits) >= 100 and sum(top1_hits) >= 0.9 * len(top1_hits)


def test_predicts_domains_for_all_entries_outside_training_set(spark, data, tmp_path):
    entries = read_table_rows(data, "data_catalog")
    inference_entries = (
        row
        for row in entries
        if not row["domain_name"] or (row["updated_at"] or CUTOFF_TIME) >= CUTOFF_TIME
    )
    labels = {row["entry_id"]: row["domain_name"] for row in inference_entries}
    predictions = learned.learned_domain_labels(
        spark, data, output_dir=str(tmp_path)
    ).collect()
    assert sorted(entry_id for entry_id, domain in predictions if domain) == sorted(
        labels
    )
    hits = [
        domain == labels[entry_id]
        for entry_id, domain in predictions
        if labels[entry_id]
    ]
    assert read_quality_report(tmp_path)["accuracy"] == pytest.approx(
        sum(hits) / len(hits)
    )
    assert sum(hits) >= 0.45 * len(hits)
    unlabelled_dir = write_tables(tmp_path, data_catalog=[(1,), (1,)])
    assert_rows(learned.learned_domain_labels(spark, unlabelled_dir), [(1, None)])


def test_semantic_search_handles_synonyms_and_typos(spark, tmp_path):
    comments = [
        ("CUST_NM", "Customer name"),
        ("CUST_AGE", "Customer age"),
        ("ORDR_ID", "Order identifier"),
        ("LOT_ID", "Lot identifier"),
    ]
    descriptions = [
        ("client_city", "Customer city"),
        ("client_tier", "Customer tier"),
        ("shop_key", "Shop identifier"),
        ("item_key", "Item identifier"),
        ("clientKey", None),
        ("cast_idx", None),
        (None, "Nothing"),
    ]
    data_dir = write_tables(
        tmp_path,
        schema_extract=[
            {"col_name": name, "col_comment": text} for name, text in comments
        ],
        data_catalog=[
            {"hive_field": name, "description": text} for name, text in descriptions
        ],
        unmatched_columns=[
            (1, "t", "CUST_ID"),
            (2, "t", "Custt Id"),
            (3, "t", None),
            (4, "t", "###"),
        ],
    )
    top_matches_df = learned.learned_meaning_search(spark, data_dir).where("place = 1")
    expected = [(row_no, "clientKey", "customer identifier", 1.0) for row_no in (1, 2)]
    assert_rows(
        top_matches_df.select("row_no", "hive_field", "shared_meanings", "score"),
        expected,
    )


def test_joint_matching_recovers_manual_mappings(spark, data):
    def read_normalised_rows(table, *columns):
        return [
            tuple(brute_force.fold(row[column]) for column in columns)
            for row in read_table_rows(data, table)
        ]

    legacy_columns = set(
        read_normalised_rows("schema_extract", "table_name", "col_name")
    )
    platform_columns = set(
        read_normalised_rows("data_catalog", "hive_table", "hive_field")
    )
    manual_mappings = read_normalised_rows(
        "mapping_history",
        "edw_table_name",
        "edw_column_name",
        "eap_table_name",
        "eap_column_name",
    )
    expected = {
        row
        for row in manual_mappings
        if row[:2] in legacy_columns and row[2:] in platform_columns
    }
    matches = table_pairs.joint_table_column_matching(spark, data).collect()
    assert max(Counter(row[:2] for row in matches).values()) == 1
    assert all(0 <= min(row[4:]) <= max(row[4:]) <= 1 for row in matches)
    labelled_columns = {row[:2] for row in expected}
    actual = {
        mapping
        for row in matches
        if (mapping := tuple(map(brute_force.fold, row[:4])))[:2] in labelled_columns
    }
    assert len(actual & expected) >= 0.93 * len(actual) and len(
        actual & expected
    ) >= 0.85 * len(labelled_columns)

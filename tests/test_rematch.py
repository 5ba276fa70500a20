from datetime import datetime

from matchframe.jobs import rematch
from matchframe.operators.balance import measured_join
from matchframe.plans import crosswalk
from matchframe.runtime import session_setting
from tests import brute_force
from tests.support import assert_rows, write_column_name_tables


def test_rematch_prunes_candidates_per_tile_before_anti_join(
    spark, tmp_path, monkeypatch
):
    candidate_counts = []

    def spy_measured_join(left, right, on, how):
        if how == "left_anti":
            candidate_counts.append(left.count())
        return measured_join(left, right, on, how)

    monkeypatch.setattr(rematch, "measured_join", spy_measured_join)
    names = [f"straßen_code_{n:02}" for n in range(80)]
    rejected = (
        {(names[0], name) for name in names}
        | {(names[1], name) for name in names[:70]}
        | {(names[2], names[2])}
    )
    reviews = [
        (n, a, b, None, None, False, datetime(2024, 1, 1))
        for n, (a, b) in enumerate(rejected)
    ]
    data_dir = write_column_name_tables(tmp_path, names, names, match_reviews=reviews)
    with session_setting(spark, "spark.matchframe.scanKeys", 40):
        actual = crosswalk.rematch_after_review_job(spark, data_dir)

    expected = [(names[0], "open", None, None)]
    for name in names[1:]:
        neg_score, target = min(
            (-brute_force.edit_score(name, b), b)
            for b in names
            if (name, b) not in rejected
        )
        expected.append((name, "proposed", target, -neg_score))
    assert_rows(actual, expected)
    assert candidate_counts[0] <= 2 * (len(names) + len(rejected))

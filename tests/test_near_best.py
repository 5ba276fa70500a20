from matchframe import settings
from matchframe.operators.close_pairs import pairs_by_ratio
from matchframe.plans import crosswalk
from matchframe.runtime import session_setting
from tests import brute_force
from tests.support import assert_rows, make_column_names, write_column_name_tables


def test_approx_best_match_avoids_full_similarity_join(spark, tmp_path, monkeypatch):
    def scoped_pairs_by_ratio(keys, targets, threshold, scope):
        assert scope, "every close pair of both whole sides is listed"
        return pairs_by_ratio(keys, targets, threshold, scope)

    monkeypatch.setattr(
        "matchframe.operators.best_match.pairs_by_ratio", scoped_pairs_by_ratio
    )
    legacy, platform = (
        sorted(set(make_column_names(seed, 70)) - {None}) for seed in (1, 2)
    )
    with session_setting(spark, settings.TILE_KEYS.key, 10):
        actual = crosswalk.approx_best_match(
            spark, write_column_name_tables(tmp_path, legacy, platform)
        )
    best_matches = [(name, *brute_force.best(name, platform)) for name in legacy]
    assert_rows(
        actual.filter("maxScore >= 80"), [row for row in best_matches if row[2] >= 80]
    )

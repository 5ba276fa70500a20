from matchframe.operators import joint_matching
from matchframe.runtime import literal_rows
from tests.support import assert_rows


def test_iterations_shuffle_numeric_ids_instead_of_names(spark, monkeypatch):
    seen_dtypes = set()
    original_table_scores = joint_matching._table_scores

    def spy_table_scores(tables, columns):
        scores_df = original_table_scores(tables, columns)
        seen_dtypes.update(dtype for _, dtype in scores_df.dtypes)
        return scores_df

    monkeypatch.setattr(joint_matching, "_table_scores", spy_table_scores)
    rows = [
        ("customer", "id"),
        ("customer", "full_name"),
        ("shipment", "id"),
        ("shipment", "gross_weight"),
    ]
    columns_df = literal_rows(spark, rows, "table string, name string")
    assert_rows(
        joint_matching.match_jointly(columns_df, columns_df),
        [(*row, *row, 1.0, 1.0) for row in rows],
    )
    assert seen_dtypes and "string" not in seen_dtypes

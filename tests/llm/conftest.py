import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture
def only_native(monkeypatch):
    """Fail if a checkpointed, written or collected plan uses Python, a Cartesian product or a nested loop join."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrame, "checkpoint", lambda df: df)
    capture_plans(DataFrame, "collect", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    yield
    forbidden_nodes = ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    assert plans and not [
        node for node in forbidden_nodes for plan in plans if node in plan
    ]

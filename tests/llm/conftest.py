import pyarrow.parquet as pq
import pytest

from tests.support.spark import get_executed_plan


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()


@pytest.fixture
def assert_native(stored_plans):
    """Return a check for Python execution and Cartesian or nested-loop joins.

    It fails if any appear in the plan of the result or of a stored intermediate table.
    """

    def assert_native_plan(result):
        plan = "\n".join([*stored_plans, get_executed_plan(result)])
        forbidden_nodes = (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
        assert [node for node in forbidden_nodes if node in plan] == []

    return assert_native_plan

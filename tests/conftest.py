import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, start_session, write_inputs
from wardlake.operators import joins, ordered
from wardlake.sources import ranges


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def large_table_plans(spark, monkeypatch):
    """Force large-table execution plans on small inputs: salted joins, sliced groups and range-split tables."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(joins, "HOT_SAMPLE", 1.0)
    monkeypatch.setattr(ranges, "RANGE_BITS", 4)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

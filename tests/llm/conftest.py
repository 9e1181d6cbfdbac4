import pytest

from receiptflow.operators import skew
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(table(spark, "documents", EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark):
    return with_conflicting_columns(table(spark, "documents", []))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with broadcast joins, then with every lookup over the broadcast threshold."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(skew, "HOT_KEYS", 2)

import pytest

from tests.llm.corpora import collect_by_id
from tests.test_recovery import run_with_shuffle_loss


@pytest.fixture
def run_losing_shuffles(spark, small_exports, as_if_large):
    """Run a query on the small sample with repeated shuffle output loss, simulating executor failures."""
    return lambda query: run_with_shuffle_loss(
        spark, lambda: collect_by_id(query(spark, small_exports))
    )

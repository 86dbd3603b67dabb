import pytest

from tests.support import setting


@pytest.fixture
def many_small_tasks(spark):
    """Disable partition coalescing and shrink Arrow batches so tiny tables mimic large ones."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        yield

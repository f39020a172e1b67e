import pytest

from hazecast.llm.queries import TOKENIZER_FILE
from hazecast.llm.vocabulary import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(get_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans on large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def batch_rows(spark, request):
    """Set and yield the maximum number of rows per Arrow batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield request.param
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.settings import session_settings


@pytest.fixture
def broadcasts(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Set the parametrized auto-broadcast join threshold for the duration of a test."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield

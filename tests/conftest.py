import pytest
from pyspark.sql import SparkSession

from reeltally.sources.store import Store
from tests.support import LARGE_DATA_CONF, clone_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The next four settings reduce startup overhead across thousands of small jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    return clone_session(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["small", "large"])
def any_spark(request, spark, large_spark):
    return spark if request.param == "small" else large_spark


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), lookup_buckets=4)

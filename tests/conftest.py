import os

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrameWriter

from clickyield.scratch import scratch_scope
from clickyield.session import build_session
from clickyield.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_physical_plan, write_tables

# Each Hypothesis example runs a Spark job, so use a few examples with many cases in each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the generated tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def generated_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["generated", "awkward", "empty"])
def any_tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Disable partition coalescing and broadcast joins to exercise large-data code paths."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("clickyield.operators.joins.BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write in the test, keyed by output location."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def recording_write(writer, location, **options):
        plans[location] = get_physical_plan(writer._df)
        original_write(writer, location, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans

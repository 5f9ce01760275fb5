import pytest

from memowatch import Tables, build_session
from tests.odd_rows import load_sample_with_edge_cases
from tests.support import SMALL, SqlReference, make_input_folder


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
        # viewfs://remote/ simulates remote storage that is only accessible through the Hadoop FileSystem API.
        "spark.hadoop.fs.viewfs.mounttable.remote.linkFallback": "file:///",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(conf: dict) -> None:
        for key, value in conf.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def folder(tmp_path_factory) -> str:
    """Return an input folder containing the small sample plus edge-case rows."""
    return make_input_folder(
        tmp_path_factory.mktemp("tables"), **load_sample_with_edge_cases()
    )


@pytest.fixture(scope="session")
def expected(folder) -> SqlReference:
    return SqlReference(folder)


@pytest.fixture(scope="session")
def models(spark):
    return Tables(spark, SMALL).text_models

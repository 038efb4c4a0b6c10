import os
from pathlib import Path

import pytest

from watchtide.session import build_session
from watchtide.sources.lakehouse import Lakehouse

pytest.register_assert_rewrite("tests.compare", "tests.query_checks")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: for hundreds of tiny jobs it costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a fractional-hour offset and DST exposes time arithmetic not done in UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("watchtide-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path))

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators.ordered import MIN_SLICE_ROWS_SETTING
from shoptrail.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Limit JIT compilation: thousands of plans run only once, so optimizing costs more than running them.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces large-data code paths and uses an unusual time zone to expose time zone bugs."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("odd"), shops.odd_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})

from __future__ import annotations

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables
from tillwatch.operators.timelines import HOT_KEY_ROWS_CONF
from tillwatch.session import build_session

# The session time zone is deliberately non-UTC, with a fractional-hour offset.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Tests run many plans on few rows, where the optimizing JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tillwatch tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Session that forces large-table plans: no auto-broadcast, and keys with 21+ rows are hot."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())

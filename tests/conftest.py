import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starsift.operators import joins
from starsift.session import start_session
from tests.support import get_query_plan
from tests.warehouses import write_edge_case_warehouse, write_empty_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with a non-UTC time zone, to expose time zone dependencies."""
    session = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths: disable broadcast joins and salt even small hot keys."""
    monkeypatch.setattr(joins, "MIN_TASK_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plans_run(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test checkpoints, writes or collects to Arrow."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(get_query_plan(df))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "toArrow", capture_plan(df_class.toArrow))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.fixture(scope="session")
def warehouse() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["warehouse", "awkward_warehouse"])
def any_warehouse(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pointsieve import limits
from pointsieve.session import build_session
from pointsieve.sources.state import JobState
from tests.odd_tables import write_edge_case_tables
from tests.support import Inbox

# Low enough that a few hundred rows exercise every code path meant for very large inputs.
TIGHT_LIMITS = {
    limits.BROADCAST_ROWS: 10,
    limits.INLINE_ROWS: 12,
    limits.GROUP_ROWS: 48,
    limits.TASK_ROWS: 150,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "pointsieve tests",
        {
            # Allow one retry per task, as would be needed after losing an executor.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            # Daylight saving time starts in this zone during the week that the test data covers.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    """A session with row limits low enough to disable the fast paths for small inputs."""
    session = spark.newSession()
    for limit, max_rows in TIGHT_LIMITS.items():
        session.conf.set(limit.key, max_rows)
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


def get_test_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def empty_tables(odd_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty-tables")
    for file in Path(odd_tables).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), tables_dir / file.name)
    return str(tables_dir)


@pytest.fixture
def folder(tmp_path):
    """A path for a job's output or state."""
    return str(tmp_path / "job")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def appended(monkeypatch):
    """The rows written by each ``JobState.append`` call, keyed by table name."""
    appends_by_table = {}
    original_append = JobState.append

    def spy_append(state, name, rows):
        appends_by_table.setdefault(name, []).append(
            (stored_df := original_append(state, name, rows)).collect()
        )
        return stored_df

    monkeypatch.setattr(JobState, "append", spy_append)
    return appends_by_table

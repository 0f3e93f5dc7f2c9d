import os
import sys
from threading import Lock

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from recordlift.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import get_query_plan, session_settings

# Pickle by value so that transports and loaders defined in tests can run in Python workers.
cloudpickle.register_pickle_by_value(sys.modules["tests"])


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the test tables at each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the query plan of every table written during the test, keyed by output path."""
    # Plans are captured from stdout, which concurrent writes share, so a lock is needed.
    plans, stdout_lock = {}, Lock()

    def with_plan_capture(write):
        def wrapper(writer, path, *args):
            with stdout_lock:
                plans[path] = get_query_plan(writer._df, "formatted")
            return write(writer, path, *args)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans

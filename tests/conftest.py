import os
from pathlib import Path

import pytest

from martloom.catalog import get_jobs
from martloom.session import build_session
from tests.builders import rows, write_inputs

SETTINGS = {
    # Use a DST time zone far from both UTC and the shop's to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Disable the optimizing JIT compiler: the suite's thousands of tiny queries finish too quickly to benefit.
    "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("martloom-tests", 8, SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def report(spark, tmp_path_factory):
    """Provide a function that runs a job on the given records and returns the selected columns as sorted rows."""

    def run_job(name: str, columns: str, **tables: list[dict]) -> list:
        return rows(
            get_jobs()[name](
                spark, write_inputs(tmp_path_factory.mktemp(name) / "in", **tables)
            ),
            columns,
        )

    return run_job

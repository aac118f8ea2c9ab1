import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tests.helpers import JOB_PROPERTY, recorded_plans, write_tables
from tickerloom.cli import JOBS
from tickerloom.runtime import build_session
from tickerloom.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="module")
def job_result(request, spark):
    """Provide ``job_result(name, input_dir)``, which returns a job's executed plans as text and its result rows.

    Small jobs are mostly idle, so the first call for a directory submits all jobs used by the module's selected tests.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    job_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in tests
        if "job_result" in test.fixturenames
    )

    def run_job(name, input_dir):
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, name)
        rows = JOBS[name](spark, input_dir).toArrow()
        return "\n".join(plans[name]), rows

    with recorded_plans() as plans, ThreadPoolExecutor(4) as pool:
        submit_jobs = cache(
            lambda input_dir: {
                name: pool.submit(run_job, name, input_dir) for name in job_names
            }
        )
        yield lambda name, input_dir: submit_jobs(input_dir)[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)

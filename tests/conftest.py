import os
import tempfile

import pytest
from pyspark.sql import SparkSession


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository.
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("quayside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.compare import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.compare import duck

    return duck(sf001)


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for files a test writes."""
    return str(tmp_path)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request):
    """A sample data folder: regular rows, or a small copy with nulls, repeats and repeated keys."""
    from tests.compare import data_dir

    return data_dir(request.param)


@pytest.fixture(scope="session")
def duck_tables(tables_dir):
    from tests.compare import duck

    return duck(tables_dir)

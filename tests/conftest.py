import os
import time

import pytest

from logfold.session import build_session

# Python workers are started by the JVM and import the package by name, so
# they need the repository on their path whatever the working folder is.
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)

# Rows collected from Spark render timestamps in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "logfold-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's output."""
    return str(tmp_path)

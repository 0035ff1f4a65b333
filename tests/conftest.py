from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starledger import session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="starledger-tests-")
    s = (SparkSession.builder.master("local[4]")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.driver.memory", "6g")
         .config("spark.checkpoint.dir", f"{work}/checkpoints")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    session.prepare(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def tmp_root(tmp_path) -> str:
    return str(tmp_path)

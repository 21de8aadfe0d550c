import os
from pathlib import Path

import pytest

from starloom.session import build_session
from starloom.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Codegen accounts for much of the runtime on tiny tables. These settings let tests share the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def generated():
    """Return the root directory of the generated tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(generated):
    return str(generated / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("clean"), **samples.CLEAN_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")

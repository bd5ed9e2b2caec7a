from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.lake import Lake
from tests.awkward import write_shop_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms4g",
            "spark.sql.shuffle.partitions": "8",
            # Fail any test whose plan contains an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            # Avoid writing one file per core for tiny tables.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # This zone had DST gaps at midnight in the years the data covers, exposing any time zone dependence.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


class _LazyDataDirs(dict):
    """Resolve a stored dataset's directory only when a test requests it."""

    def __missing__(self, name: str) -> str:
        return get_data_dir({"usual": "sf0.01", "large": "sf0.1"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the datasets every query must handle: `usual`, `large`, `awkward` and `empty`."""
    return _LazyDataDirs(
        awkward=write_shop_tables(tmp_path_factory.mktemp("awkward"), seed=1),
        empty=write_shop_tables(tmp_path_factory.mktemp("empty"), seed=None),
    )

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from starwright.session import create_session_builder
from starwright.sources.catalog import Layer
from tests.awkward import write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create the shared SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def layer(spark: SparkSession) -> Layer:
    return Layer.scratch(spark, "test")


@pytest.fixture
def stop_at(spark: SparkSession) -> Callable[[str], AbstractContextManager]:
    """Inject a failure just before the first SQL statement containing a substring, and expect the block to raise it."""
    original_sql = spark.sql

    @contextmanager
    def inject_failure(substring: str) -> Iterator[None]:
        def execute_or_raise(statement: str) -> object:
            if substring in statement:
                raise InterruptedError(statement)
            return original_sql(statement)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(spark, "sql", execute_or_raise)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: disable automatic broadcasts and partition coalescing, and lower skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)

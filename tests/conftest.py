from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayside import Lakehouse, build_session
from quayside.session import generate_unique_token
from tests.odd_feeds import write_empty_feeds, write_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, so the optimizing JIT compiler would only compete with them for CPU.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a fractional-hour UTC offset so that time-zone-dependent results fail the tests.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lakehouse(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(
        spark, str(tmp_path / "lakehouse"), prefix=f"test_{generate_unique_token()}_"
    )


@pytest.fixture
def landing_root(tmp_path: Path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def land(landing_root: str) -> Callable[[str, dict[str, str | bytes]], str]:
    """Provide a function that writes files to ``<interval>/<dataset>`` in the landing zone and returns that directory."""

    def write_batch(batch: str, files: dict[str, str | bytes]) -> str:
        batch_dir = Path(landing_root, batch)
        batch_dir.mkdir(parents=True, exist_ok=True)
        for name, content in files.items():
            (batch_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (batch_dir / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return str(batch_dir)

    return write_batch

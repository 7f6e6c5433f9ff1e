from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forgelake.session import build_session
from forgelake.sources.files import Folder
from forgelake.sources.tables import StoredTable
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import Stopped, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> StoredTable:
    return StoredTable(spark, tmp_path / "table")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session configuration for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a one-time failure just before or just after the next commit to the named table."""
    original_create_text = Folder.create_text

    def inject_failure(table_name: str, after_publishing: bool = False) -> None:
        def failing_create_text(folder: Folder, name: str, text: str) -> None:
            if not folder.path.endswith(table_name):
                return original_create_text(folder, name, text)
            monkeypatch.setattr(Folder, "create_text", original_create_text)
            if after_publishing:
                original_create_text(folder, name, text)
            raise Stopped(table_name)

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    return inject_failure

import os
from pathlib import Path

import pytest

from martwright.session import build_session
from martwright.sinks.warehouse import Warehouse
from tests import made_up
from tests.comparison import plans_for_large_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a directory of small tables containing nulls, duplicates, ties and boundary values."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in made_up.generate_edge_case_tables().items():
        made_up.write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in made_up.SCHEMAS:
        made_up.write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def as_if_large(spark):
    with plans_for_large_input(spark):
        yield


@pytest.fixture
def stop_once(monkeypatch):
    """Patch a function to raise ``made_up.Stop`` instead of running on the first call whose arguments satisfy ``when``."""

    def inject_failure(target, name: str, when=lambda *args: True) -> None:
        original = getattr(target, name)

        def fail_once(*args, **kwargs):
            if when(*args):
                monkeypatch.setattr(target, name, original)
                raise made_up.Stop
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, fail_once)

    return inject_failure

import os
from pathlib import Path

import pytest

from setlake.session import build_session
from setlake.sources.lake import Lake
from setlake.sources.landing_zone import LandingZone
from tests.messy_archive import generate_messy_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})

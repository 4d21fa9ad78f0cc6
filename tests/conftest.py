import os
from pathlib import Path

import pytest

from matchvault.session import build_session
from tests.builders import read_table_rows, write_tables
from tests.comparing import run_reference_sql
from tests.odd_data import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test time is dominated by planning many tiny jobs, which these settings speed up.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample tables, which contain 500 matches."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to small generated tables that cover input edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def changed_dir(odd_dir, tmp_path_factory) -> str:
    """Path to the edge-case request tables and the archive after all appends and revisions."""
    return write_tables(
        tmp_path_factory.mktemp("changed"),
        logs_raw=run_reference_sql("final_documents", odd_dir),
        **{
            name: read_table_rows(odd_dir, name)
            for name in ("player_lookups", "name_searches")
        },
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out(tmp_path) -> str:
    """Path to an output folder that doesn't exist yet."""
    return str(tmp_path / "out")

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, settings

from tallylake.session import get_local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import TABLES, sample_dir

# Each example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="module")
def spark_settings() -> dict[str, str]:
    """Return extra Spark settings. Override this fixture in a module to configure its session."""
    return {}


@pytest.fixture(scope="module")
def spark(tmp_path_factory, spark_settings):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = get_local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": warehouse,
            **spark_settings,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory containing an empty copy of every table."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(f"{sample_dir('sf0.001')}/{filename}").empty_table(),
            output_dir / filename,
        )
    return str(output_dir)

from __future__ import annotations

import pytest

from tallylake.session import get_local_session


@pytest.fixture(scope="package")
def spark(tmp_path_factory):
    """Share one session across corpus tests. Small Arrow batches make groups and texts cross batch boundaries."""
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = get_local_session(
        3, {"spark.driver.memory": "4g", "spark.sql.warehouse.dir": warehouse}
    )
    # Set this at runtime, since settings passed at JVM startup would leak into later test sessions.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

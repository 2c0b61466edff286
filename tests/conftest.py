from __future__ import annotations

import os
import tempfile

import pytest

from supplyplan.schemas import SOURCE_SCHEMAS
from supplyplan.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app_name="supplyplan-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="supplyplan-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sample folders sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as a folder of source tables; missing tables are
    written empty. Returns the folder."""
    root = tempfile.mkdtemp(prefix="supplyplan-tables-")
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *cols) -> set[tuple]:
    """The rows of ``df`` (optionally some columns) as a set of tuples."""
    if cols:
        df = df.select(*cols)
    return {tuple(r) for r in df.collect()}

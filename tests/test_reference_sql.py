"""Each job that plain SQL can state matches its reference SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from atlasfold.plans import queries
from atlasfold.plans.reference_sql import reference_sql
from tests.compare import diff, pandas_rows, spark_rows

TABLES = ("file_view", "manifest_records", "released_entities", "projects", "centers", "data_model", "column_notes")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    got = getattr(queries, name)(spark, folder)
    expected = duck(folder).execute(reference_sql()[name]).df()
    assert list(expected.columns) == got.columns
    a, b = spark_rows(got), pandas_rows(expected, got.columns)
    assert a == b, diff(a, b)

"""Queries with a plain-SQL statement of their result, compared with DuckDB
over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from salesframe.sources.registry import FILE_DEDUP_SQL, file_dedup
from salesframe.sources.tables import read_table


def duck(folder: str, query: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return sorted(con.execute(query).fetchall(), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_file_dedup_matches_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted((tuple(r) for r in file_dedup(read_table(spark, folder, "workbook_files")).collect()), key=repr)
    assert got == duck(folder, FILE_DEDUP_SQL, ["workbook_files"])

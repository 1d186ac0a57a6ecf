"""Every query with reference SQL returns exactly the SQL's rows.

The SQL is written the naive way (every pair for similarity, every
example's full history for engagement), so it checks the pruned and
prefix-sum plans independently.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from lodgerank.plans import queries
from tests.compare import duckdb_rows, same_rows

SQL_DIR = Path(queries.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    got = getattr(queries, name)(spark, data_dir).toPandas()
    want = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), data_dir)
    problem = same_rows(got, want)
    assert problem is None, problem

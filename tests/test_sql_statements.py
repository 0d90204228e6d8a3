"""Every job against its SQL statement, evaluated by DuckDB over the same tables.

The ``odd`` folder holds the tables with nulls, repeated rows and repeated
keys, so each cleaning rule meets its awkward cases.  A job named ``x``
states its result in ``job_statements.X_SQL``.
"""

from __future__ import annotations

import os

import pytest

from cohortlink import job_statements, jobs

from .oracle import differences, duckdb_rows

STATED = sorted(name[:-4].lower() for name in dir(job_statements)
                if name.endswith("_SQL") and not name.startswith("_"))


@pytest.mark.parametrize("name", STATED)
def test_job_matches_its_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    cols, expected = duckdb_rows(folder, getattr(job_statements, f"{name.upper()}_SQL"))
    assert differences(df.columns, rows, cols, expected) == ""


def test_every_job_with_sql_is_covered():
    assert len(STATED) >= 60
    for name in STATED:
        assert callable(getattr(jobs, name))

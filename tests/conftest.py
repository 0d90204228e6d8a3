"""Shared Spark session and table folders for the tests.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01, sf0.1 and odd
table folders.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from cohortlink.session import OUTPUT_DIR_KEY


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (SparkSession.builder.master("local[*]")
               .appName("cohortlink-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    session.conf.set(OUTPUT_DIR_KEY, str(scratch / "output"))
    yield session
    session.stop()


def rows_of(df, *cols):
    """Rows of ``df`` (or of ``cols``) as a sorted list of tuples, nulls first."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()),
                  key=lambda t: tuple((v is not None, v) for v in t))


def physical_plan(df) -> str:
    """The plan that Spark starts ``df`` with, as text."""
    return df._jdf.queryExecution().executedPlan().toString()

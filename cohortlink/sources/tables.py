"""Reading the source tables and writing results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Source tables of an admission study, stored as ``<folder>/<name>.parquet``.
SOURCE_TABLES = (
    "roster_grid", "applications", "registry", "decisions", "birthplace_fixes", "name_aliases",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, read as Parquet (filters and projections push down)."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing earlier output there."""
    # Static: a rerun also removes partitions that it no longer has.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_written(spark: SparkSession, path: str, columns: Sequence[str],
                 schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_table`, columns in ``columns`` order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*columns)

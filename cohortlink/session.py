"""Session settings and the shared folder results are written to."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the folder that jobs write their tables to.  Where
# it is unset, jobs write below the cluster's checkpoint folder.
OUTPUT_DIR_KEY = "spark.cohortlink.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.cohortlink.outputDir``, else below the checkpoint folder."""
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_root(spark)
    if base:
        return f"{base}/cohortlink"
    raise RuntimeError(
        f"no output folder: set {OUTPUT_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a shared folder")


# A step that a plan is passed through: ``keep_plan`` or ``cut_lineage``.
Cut = Callable[[DataFrame], DataFrame]


def keep_plan(df: DataFrame) -> DataFrame:
    """Continue from ``df`` as it is: the cut that writes nothing."""
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the files.

    The plan runs once (a reliable RDD checkpoint would compute it a second
    time to write it).  A lost executor then recomputes from the written
    files rather than from the raw sources, later plans stay small instead
    of repeating every step that produced ``df``, and reading the table back
    prunes columns and pushes filters into the scan.  Each call writes a new
    folder, so concurrent jobs never share one.

    Inside a ``with Scratch(...)`` block the table belongs to that block and goes with it.
    """
    run = _open_run.get()
    return run.cut(df) if run else _stored(df, f"{output_root(df.sparkSession)}/_lineage")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new folder below ``folder`` and read back."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, in a folder of their own in the shared folder.

    ``cut`` writes a table and continues from its files, like ``cut_lineage``.
    Leaving the ``with`` block removes the folder, so nothing that is still to
    be read may depend on it: pass what the caller gets through ``keep``,
    which writes outside that folder.  Where the caller is such a run itself,
    the table then belongs to the caller's.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{output_root(spark)}/_scratch/{uuid.uuid4().hex}"

    def __enter__(self) -> Scratch:
        self.caller = _open_run.get()
        _open_run.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _open_run.set(self.caller)
        remove_folder(self.spark, self.root)

    def cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` below the run's folder and read it back."""
        return _stored(df, self.root)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a result that outlives the run's folder and read it back."""
        return self.caller.cut(df) if self.caller else _stored(df, f"{output_root(self.spark)}/_lineage")


# The run whose ``with`` block is being executed, in this thread.
_open_run: ContextVar[Scratch | None] = ContextVar("open_run", default=None)


def tidy(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``job`` with its result written, and the intermediate tables that it cut at removed."""
    @wraps(job)
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        with Scratch(spark) as scratch:
            return scratch.keep(job(spark, source_dir))
    return run


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, on whatever file system holds it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


# Settings a job benefits from at any scale: adaptive execution re-plans
# joins and shuffle partitions from real sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "cohortlink", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``; the web UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

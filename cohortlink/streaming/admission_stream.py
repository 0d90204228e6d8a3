"""The 2024/25 admission rate, kept current while decision rows stream in.

One new row can change which rows of its name, programme or applicant survive
the cleaning.  Each micro-batch therefore lands its rows, works out which
participants they can affect, and runs the cohort pipeline for those alone.  Their
new counts go to a tally; the rate adds up the latest tally of every name.

* Restart safety: the stream's checkpoint records which files were
  consumed.  A batch replayed after a crash overwrites its own rows and
  tally, so rows are neither lost nor counted twice.
* Late rows: there is no watermark; a row counts however late it arrives.
* The roster side is static: a changed roster needs a new state folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlink.functions import strip, upper_key
from cohortlink.operators import count_by, fill_cells, remap_key, row_percent
from cohortlink.plans import decision_path, outcomes, reports, roster
from cohortlink.session import Scratch, cut_lineage
from cohortlink.sources.sheets import roster_rows, sheets_of
from cohortlink.sources.tables import read_written, write_table

RATE_SCHEMA = "prepared boolean, outcome string, n bigint, pct double"
RATE_COLUMNS = ("prepared", "outcome", "n", "pct")
TALLY_SCHEMA = "name string, cells array<struct<prepared: boolean, outcome: string, n: bigint>>"


def affected(landed: DataFrame, batch_id: int, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The names whose counts a batch may change, and the decision rows that decide on them.

    A row bears on all rows of its name, these on all rows of their
    applicants, and these on other names of the same applicants.  Names that an
    alias joins are counted together.
    """
    named = landed.withColumn("_name", strip(upper_key("name"))).where(F.col("_name").isNotNull())
    keys = cut_lineage(remap_key(named.select("_name", F.col("_name").alias("name"), "applicant_id", "batch_id").distinct(),
                                 aliases, "name"))

    def with_shared_applicants(names: DataFrame) -> DataFrame:
        applicants = keys.join(names, "_name", "left_semi").select("applicant_id").distinct()
        return cut_lineage(names.union(keys.join(applicants, "applicant_id", "left_semi").select("_name")).distinct())

    changed = with_shared_applicants(keys.where(F.col("batch_id") == batch_id).select("_name").distinct())
    names = cut_lineage(keys.join(changed, "_name", "left_semi").select("name").distinct())
    deciding = with_shared_applicants(keys.join(names, "name", "left_semi").select("_name").distinct())
    return names, named.join(deciding, "_name", "left_semi")


def tally(decisions: DataFrame, summary: DataFrame, aliases: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Applicants per preparation and outcome for each link name, or for ``names`` alone.

    A name of ``names`` that has no applicant left gets a null.
    """
    clean = decision_path.clean_decisions(decisions, aliases, cut=cut_lineage)
    if names is not None:
        clean = clean.join(names, "name", "left_semi")
    people = outcomes.persons(decision_path.outcomes_from_decisions(cut_lineage(clean), summary))
    cells = (count_by(reports.applicants(people), ["name", "prepared", "outcome"]).groupBy("name")
             .agg(F.collect_list(F.struct("prepared", "outcome", "n")).alias("cells")))
    return cells if names is None else names.join(cells, "name", "left")


def current_rate(tallies: DataFrame) -> DataFrame:
    """The admission rate from the latest tally of every name."""
    latest = tallies.groupBy("name").agg(F.max_by("cells", "batch_id").alias("cells"))
    counts = latest.select(F.inline("cells")).groupBy("prepared", "outcome").agg(F.sum("n").alias("n"))
    return row_percent(fill_cells(counts, ["prepared"], "outcome"), ["prepared"])


def _read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    try:
        return read_written(spark, path, RATE_COLUMNS, schema=RATE_SCHEMA)
    except AnalysisException:
        return spark.createDataFrame([], RATE_SCHEMA)


def run_until_caught_up(spark: SparkSession, folder: str, file_pattern: str, state_dir: str,
                        checkpoint_dir: str, grid: DataFrame, fixes: DataFrame,
                        aliases: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every decision file in ``folder`` not yet seen, then return the current rate.

    ``file_pattern`` selects the decision files (a glob such as
    ``*.parquet``).  Landed rows, tallies and the result live in ``state_dir``;
    the stream checkpoint in ``checkpoint_dir``.  Both must be shared folders.
    """
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    summary_path = f"{state_dir}/roster_summary"
    write_table(roster.roster_summary_corrected(
        roster_rows(grid, sheets_of((decision_path.DECISION_COHORT,))), fixes),
        summary_path)
    summary = spark.read.parquet(summary_path)
    landed, tallies = f"{state_dir}/decisions", f"{state_dir}/tallies"
    result = f"{state_dir}/admission_rate"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{landed}/batch_id={batch_id}")
        rows, names = spark.read.schema(schema).parquet(landed), None
        with Scratch(spark):
            if batch_id > 0:  # the first batch affects every name there is
                names, rows = affected(rows, batch_id, aliases)
            write_table(tally(rows, summary, aliases, names), f"{tallies}/batch_id={batch_id}")
        write_table(current_rate(spark.read.schema(TALLY_SCHEMA).parquet(tallies)), result)

    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(folder).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _read_or_empty(spark, result)

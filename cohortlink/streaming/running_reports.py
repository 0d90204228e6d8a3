"""Reports that grow with their source table, from new rows alone.

Each micro-batch is reduced to a small summary that is stored under its number.  The
report combines the summaries of all batches, so old rows are never read again.  A
batch that is replayed after a stop replaces its own summary; rows are neither lost
nor counted twice, and it doesn't matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlink.functions import remove_literal, strip
from cohortlink.session import Scratch, cut_lineage
from cohortlink.sources.tables import write_table

# Size of a quantile sketch: ranks are off by about 0.2 %.
SKETCH_SIZE = 2000
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
DAY_ZERO = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def run_summaries(spark: SparkSession, folder: str, file_pattern: str, state_dir: str, schema: str,
                  summarise: Callable[[DataFrame, int], DataFrame], max_files_per_trigger: int | None = None) -> DataFrame:
    """Summarise every file of ``folder`` not seen yet; return the summaries of all batches so far.

    ``summarise`` turns a batch and its number into rows of ``schema``.  ``state_dir`` must be a
    shared folder.
    """
    source = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    reader = spark.readStream.schema(source).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark):
            write_table(summarise(batch, batch_id), f"{state_dir}/summaries/batch_id={batch_id}")

    query = (reader.parquet(folder).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{state_dir}/summaries")


def late_decisions_per_week(spark: SparkSession, folder: str, file_pattern: str, state_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Decisions per week, and how many of them were loaded more than seven days later.

    Weeks start on Monday.  Rows equal in all columns count once, also if they arrive in
    different batches: a fingerprint of every row is kept for that.
    """
    seen = f"{state_dir}/seen"

    def summarise(batch: DataFrame, batch_id: int) -> DataFrame:
        # Hashes pass over nulls, so the columns that have one are told apart as well.
        row = [F.col(f"`{c}`") for c in batch.columns]
        row += [c.isNull() for c in row]
        prints = [F.xxhash64(F.lit(i), *row).alias(f"print_{i}") for i in (0, 1)]
        rows = batch.select(*[F.col(c).cast("timestamp_ntz").alias(c) for c in ("decided_at", "loaded_at")], *prints)
        rows = rows.dropDuplicates(["print_0", "print_1"])
        if batch_id > 0:
            earlier = (spark.read.schema("print_0 long, print_1 long, batch_id long").parquet(seen)
                       .where(F.col("batch_id") < batch_id))
            rows = rows.join(earlier, ["print_0", "print_1"], "left_anti")
        rows = cut_lineage(rows)
        write_table(rows.select("print_0", "print_1"), f"{seen}/batch_id={batch_id}")
        day = F.col("decided_at").cast("date")
        late = F.col("loaded_at") > F.col("decided_at") + F.expr("INTERVAL '168' HOUR")
        return rows.groupBy(F.date_sub(day, F.weekday(day)).alias("week_start")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"), F.max("loaded_at").alias("last_loaded_at"))

    schema = "week_start date, n bigint, n_late bigint, last_loaded_at timestamp_ntz"
    summaries = run_summaries(spark, folder, file_pattern, state_dir, schema, summarise, max_files_per_trigger)
    return summaries.groupBy("week_start").agg(
        F.sum("n").alias("n"), F.sum("n_late").alias("n_late"), F.max("last_loaded_at").alias("last_loaded_at"))


def submission_times(spark: SparkSession, folder: str, file_pattern: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """When a tenth, half and nine tenths of each programme's applications had come in.

    The summaries are mergeable quantile sketches, one per cohort and programme.
    """
    def summarise(batch: DataFrame, _: int) -> DataFrame:
        moment = F.expr(f"timestampdiff(MICROSECOND, {DAY_ZERO}, CAST(submitted_at AS TIMESTAMP_NTZ))")
        rows = batch.select("cohort", strip(remove_literal("programme")).alias("programme"), moment.alias("moment"))
        return rows.where(F.col("programme").isNotNull()).groupBy("cohort", "programme").agg(
            F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("moment", SKETCH_SIZE).alias("sketch"))

    schema = "cohort string, programme string, n bigint, sketch binary"
    summaries = run_summaries(spark, folder, file_pattern, state_dir, schema, summarise, max_files_per_trigger)
    merged = summaries.groupBy("cohort", "programme").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    times = {name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)) for name, share in SHARES.items()}
    return merged.select("cohort", "programme", "n", *[c.alias(n) for n, c in times.items()]).withColumns(
        {name: F.expr(f"timestampadd(MICROSECOND, {name}, {DAY_ZERO})") for name in SHARES})

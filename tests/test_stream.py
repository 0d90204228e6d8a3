"""The streaming admission rate: arriving files, reruns and restart safety."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlink import jobs
from cohortlink.plans import decision_path, outcomes, reports, roster
from cohortlink.session import cut_lineage
from cohortlink.sources.sheets import roster_rows, sheets_of
from cohortlink.sources.tables import read_table
from cohortlink.streaming import admission_stream

from .conftest import rows_of


def _batch_rate(spark, decisions_path, grid, fixes, aliases):
    """The rate from one pass of the cohort pipeline over all decisions."""
    summary = roster.roster_summary_corrected(roster_rows(grid, sheets_of(("2024/25",))), fixes)
    clean = cut_lineage(decision_path.clean_decisions(spark.read.parquet(decisions_path), aliases, cut=cut_lineage))
    return reports.admission_rate(outcomes.persons(decision_path.outcomes_from_decisions(clean, summary)))


def test_stream_catches_up_file_by_file_and_never_counts_twice(spark, data_dir, tmp_path):
    odd = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(odd, "decisions.parquet"))
    half = table.num_rows // 2
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    pq.write_table(table.slice(0, half), incoming / "decisions_1.parquet")
    grid = read_table(spark, odd, "roster_grid")
    fixes = read_table(spark, odd, "birthplace_fixes")
    aliases = read_table(spark, odd, "name_aliases")
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "state" / "checkpoint")

    def run():
        return admission_stream.run_until_caught_up(
            spark, str(incoming), "decisions_*.parquet", state, checkpoint,
            grid=grid, fixes=fixes, aliases=aliases)

    first = rows_of(run())
    assert first == rows_of(_batch_rate(spark, str(incoming / "decisions_1.parquet"),
                                        grid, fixes, aliases))
    assert rows_of(run()) == first

    pq.write_table(table.slice(half), incoming / "decisions_2.parquet")
    both = rows_of(run())
    assert both == rows_of(_batch_rate(spark, str(incoming), grid, fixes, aliases))
    assert rows_of(run()) == both


def test_stream_job_sees_files_added_to_the_table(spark, data_dir, tmp_path):
    odd, source = os.path.join(data_dir, "odd"), tmp_path / "tables"
    (source / "decisions.parquet").mkdir(parents=True)
    for name in ("roster_grid", "birthplace_fixes", "name_aliases"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), source / f"{name}.parquet")
    table = pq.read_table(os.path.join(odd, "decisions.parquet"))
    half = table.num_rows // 2
    for part, rows in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(rows, source / "decisions.parquet" / f"part-{part}.parquet")
        rate = rows_of(jobs.admission_rate_stream(spark, str(source)))
        assert rate == rows_of(_batch_rate(spark, str(source / "decisions.parquet"), *(
            read_table(spark, odd, name) for name in ("roster_grid", "birthplace_fixes", "name_aliases"))))


def test_stopped_batch_is_counted_once(spark, data_dir, tmp_path, monkeypatch):
    """The second batch stops after its rows were landed and tallied, before the rate was written."""
    odd = os.path.join(data_dir, "odd")
    tables = [read_table(spark, odd, name) for name in ("roster_grid", "birthplace_fixes", "name_aliases")]
    rows = pq.read_table(os.path.join(odd, "decisions.parquet"))
    incoming, state = tmp_path / "incoming", str(tmp_path / "state")
    incoming.mkdir()

    def run():
        return admission_stream.run_until_caught_up(spark, str(incoming), "*.parquet", state, f"{state}/checkpoint", *tables)

    pq.write_table(rows.slice(0, 1000), incoming / "a.parquet")
    run()
    pq.write_table(rows.slice(1000), incoming / "b.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(admission_stream, "current_rate", None)
        with pytest.raises(StreamingQueryException):
            run()
    assert rows_of(run()) == rows_of(_batch_rate(spark, str(incoming), *tables))


def test_new_rows_reach_names_through_shared_applicants(spark, data_dir, tmp_path):
    """Made-up decisions, one row a file, in which later rows undo what earlier ones gave."""
    odd = os.path.join(data_dir, "odd")
    tables = [read_table(spark, odd, name) for name in ("roster_grid", "birthplace_fixes")]
    tables.append(spark.createDataFrame([("ADA B", "ADA")], "name string, new_name string"))
    decisions = [(1, "Ada", "P", "A", "N"), (1, "Bo", "Q", "A", "N"), (2, "Cy", "P", "K", "I"),
                 (1, "Bo", "R", "A", "I"), (3, "Cy", "P", "K", "N"), (4, "Ada B", "P", "A", "I"), (5, "Bo", "P", "A", "N")]
    incoming, state = tmp_path / "incoming", str(tmp_path / "state")
    incoming.mkdir()
    columns = ["applicant_id", "name", "programme", "funding", "decision"]
    for i, row in enumerate(decisions):
        pq.write_table(pa.table({c: [v] for c, v in zip(columns, row, strict=True)}), incoming / f"{i}.parquet")
        found = admission_stream.run_until_caught_up(
            spark, str(incoming), "*.parquet", state, f"{state}/checkpoint", *tables)
        assert rows_of(found) == rows_of(_batch_rate(spark, str(incoming), *tables))

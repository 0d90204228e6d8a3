"""Streamed reports against one pass over all rows, with rows arriving in several files.

All decisions and applications are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from cohortlink.streaming import running_reports

from .conftest import rows_of

START = dt.datetime(2024, 3, 1)


def arriving(spark, folder, rows, schema, run):
    """Result after each of three portions of ``rows`` has arrived."""
    for part in range(3):
        spark.createDataFrame(rows[part::3], schema).coalesce(1).write.mode("append").parquet(str(folder))
        result = run()
    return result


def test_late_decisions_count_once_whenever_they_come(spark, tmp_path):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        decided = START + dt.timedelta(hours=rng.randint(0, 900))
        rows.append((i, rng.choice([None, "A", "B"]), rng.choice([None, "A", "B"]), decided, decided + dt.timedelta(hours=rng.choice([-5, 1, 168, 169, 900]))))
    rows += rows[:100]
    rng.shuffle(rows)
    found = arriving(spark, tmp_path / "in", rows, "id long, name string, programme string, decided_at timestamp_ntz, loaded_at timestamp_ntz",
                     lambda: running_reports.late_decisions_per_week(spark, str(tmp_path / "in"), "*.parquet", str(tmp_path / "state"), 1))
    weeks = defaultdict(list)
    for row in set(rows):
        weeks[row[3].date() - dt.timedelta(days=row[3].weekday())].append(row)
    assert rows_of(found) == sorted(
        (week, len(own), sum(r[4] - r[3] > dt.timedelta(days=7) for r in own), max(r[4] for r in own)) for week, own in weeks.items())


def test_submission_times_are_near_the_true_ranks(spark, tmp_path):
    rng = random.Random(2)
    rows = [("2022/23", rng.choice([None, "P", " P (angol nyelven)", "Q"]), START + dt.timedelta(seconds=rng.randint(0, 10**7))) for _ in range(9000)]
    found = arriving(spark, tmp_path / "in", rows, "cohort string, programme string, submitted_at timestamp_ntz",
                     lambda: running_reports.submission_times(spark, str(tmp_path / "in"), "*.parquet", str(tmp_path / "state")))
    times = {name: sorted(t for _, p, t in rows if p and p.strip()[0] == name) for name in "PQ"}
    assert sorted(r["programme"] for r in found.collect()) == ["P", "Q"]
    for r in found.collect():
        own = times[r["programme"]]
        assert r["n"] == len(own)
        for column, share in running_reports.SHARES.items():
            assert sum(t <= r[column] for t in own) / len(own) == pytest.approx(share, abs=0.01)

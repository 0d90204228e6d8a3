"""Group rules, joins, reshaping and checks on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from cohortlink import operators as op

from .conftest import rows_of


def test_group_size_counts_rows_and_nulls_get_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")],
                               "k long, v string")
    assert rows_of(op.group_size(df, ["k"], "n")) == [
        (None, "d", None), (None, "e", None), (1, "a", 2), (1, "b", 2), (2, "c", 1)]


def test_prefer_when_multiple_is_not_a_deduplication(spark):
    # groups {K}; {A, K}; {K, K}; {A, A, K}; a row with a null key
    df = spark.createDataFrame(
        [(1, "K"), (2, "A"), (2, "K"), (3, "K"), (3, "K"), (4, "A"), (4, "A"), (4, "K"), (None, "A")],
        "g long, funding string")
    got = rows_of(op.prefer_when_multiple(df, ["g"], F.col("funding") == "A"))
    assert got == [(1, "K"), (2, "A"), (4, "A"), (4, "A")]


def test_prefer_if_any_keeps_hits_when_any_and_is_idempotent(spark):
    # groups {I, N}; {N, N}; {I, I, N}; {null}
    df = spark.createDataFrame(
        [(1, "I"), (1, "N"), (2, "N"), (2, "N"), (3, "I"), (3, "I"), (3, "N"), (4, None)],
        "g long, d string")
    pick = F.col("d") == "I"
    once = op.prefer_if_any(df, ["g"], pick)
    assert rows_of(once) == [(1, "I"), (2, "N"), (2, "N"), (3, "I"), (3, "I"), (4, None)]
    assert rows_of(op.prefer_if_any(once, ["g"], pick)) == rows_of(once)


def test_keep_unambiguous_needs_exactly_one_non_null_id(spark):
    # ids {1, 1}; {1, 2}; {1, null}; {null}
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 1), ("c", None), ("d", None)],
        "name string, id long")
    assert rows_of(op.keep_unambiguous(df, ["name"], "id")) == [
        ("a", 1), ("a", 1), ("c", None), ("c", 1)]
    assert rows_of(op.ambiguous_groups(df, ["name"], "id")) == [("b", 2, 2), ("d", 0, 1)]


def test_ordered_concat_keeps_order_and_repeats(spark):
    df = spark.createDataFrame(
        [("x", 0, "w1", 3, "b"), ("x", 0, "w1", 5, "a"), ("x", 1, "w0", 1, "b"),
         ("x", 0, "w2", 1, None), ("y", 0, "w1", 1, None)],
        "k string, s int, w string, r int, v string")
    got = rows_of(op.ordered_concat(df, ["k"], "v", ["s", "w", "r"], chunk=["s", "w"],
                                    out="vs", count="n"))
    assert got == [("x", "b; a; b", 4), ("y", None, 1)]
    flat = rows_of(op.ordered_concat(df, ["k"], "v", ["s", "w", "r"], out="vs"))
    assert flat == [("x", "b; a; b"), ("y", None)]


def test_first_per_group_takes_whole_first_row_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", 2, "p"), ("a", None, "q"), ("a", 1, "r"), ("b", 5, "s"), (None, 0, "t")],
        "k string, o long, v string")
    assert rows_of(op.first_per_group(df, ["k"], ["o"])) == [("a", None, "q"), ("b", 5, "s")]


def test_collapse_subset_reduces_only_matching_rows(spark):
    df = spark.createDataFrame(
        [("a", "rejected", 2), ("a", "rejected", 1), ("a", "admitted", 3), ("a", "admitted", 3),
         (None, "rejected", 4), (None, "not_applied", 5)], "k string, outcome string, o long")
    got = rows_of(op.collapse_subset(df, F.col("outcome") == "rejected", ["k"], ["o"]))
    assert got == [(None, "not_applied", 5), ("a", "admitted", 3), ("a", "admitted", 3),
                   ("a", "rejected", 1)]


def test_link_full_matches_a_full_outer_join(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, l long")
    right = spark.createDataFrame([("a", 10), ("c", 30), ("c", 31), (None, 40)], "k string, r long")
    got = rows_of(op.link_full(left, right, ["k"]), "k", "l", "r")
    native = left.join(right, left.k == right.k, "full").select(
        F.coalesce(left.k, right.k).alias("k"), "l", "r")
    assert got == rows_of(native)


def test_override_and_remap_touch_only_listed_keys(spark):
    rows = spark.createDataFrame([("Ada", "X"), ("Bo", "Y"), (None, "Z")], "name string, place string")
    fixes = spark.createDataFrame([("Ada", "Q")], "name string, place string")
    assert rows_of(op.override_by_key(rows, fixes, "name", "place")) == [
        (None, "Z"), ("Ada", "Q"), ("Bo", "Y")]
    aliases = spark.createDataFrame([("Ada", "Bo"), ("Bo", "Cy")], "name string, new_name string")
    # one pass: Ada becomes Bo, which is not looked up again
    assert rows_of(op.remap_key(rows, aliases, "name"), "name") == [(None,), ("Bo",), ("Cy",)]


def test_keep_groups_with_and_missing_values(spark):
    df = spark.createDataFrame(
        [("P", True), ("P", False), ("Q", False), (None, True), (None, False)],
        "programme string, prepared boolean")
    assert rows_of(op.keep_groups_with(df, "programme", F.col("prepared"))) == [
        ("P", False), ("P", True)]
    other = spark.createDataFrame([("P",), (None,)], "programme string")
    assert rows_of(op.missing_values(df, "programme", other, "programme")) == [("Q",)]


def test_crosstab_is_dense_over_observed_levels(spark):
    df = spark.createDataFrame(
        [("A", "I"), ("A", "I"), ("K", "N"), ("A", None), (None, "x"), ("K", "i")],
        "f string, d string")
    assert rows_of(op.crosstab(df, ["f"], "d")) == [
        ("A", "I", 2), ("A", "N", 0), ("A", "i", 0), ("K", "I", 0), ("K", "N", 1), ("K", "i", 1)]
    declared = op.crosstab(df, ["f"], "d", levels=["I", "N", "never"])
    assert rows_of(declared, "d") == [("I",), ("I",), ("N",), ("N",)]


def test_share_table_rows_sum_to_100(spark):
    df = spark.createDataFrame([(True, "a"), (True, "b"), (True, "b"), (False, "a")],
                               "p boolean, outcome string")
    got = {(r.p, r.outcome): (r.n, r.pct) for r in op.share_table(df, ["p"], "outcome").collect()}
    assert got[(True, "b")][0] == 2 and got[(False, "b")] == (0, 0.0)
    assert got[(True, "a")][1] == pytest.approx(100 / 3)
    assert sum(v[1] for k, v in got.items() if k[0]) == pytest.approx(100.0)


def test_melt_and_order_categories(spark):
    wide = spark.createDataFrame([(True, 3, 0), (False, 1, 2)], "p boolean, a long, b long")
    assert rows_of(op.melt(wide, ["p"], ["a", "b"], "k", "v")) == [
        (False, "a", 1), (False, "b", 2), (True, "a", 3), (True, "b", 0)]
    df = spark.createDataFrame([("rejected",), ("other",), ("admitted",)], "o string")
    assert rows_of(op.order_categories(df, "o", ["admitted", "rejected"])) == [
        ("admitted", 1), ("rejected", 2)]


def test_checks_tell_null_keys_from_duplicates(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None)], "k string, v string")
    complete = op.check_complete_keys(df, ["k", "v"], "c").collect()[0]
    assert (complete.expected, complete.actual, complete.passed) == (3, 2, False)
    dup = spark.createDataFrame([("a",), ("a",)], "k string")
    assert op.check_complete_keys(dup, ["k"], "c").collect()[0].passed
    assert not op.check_unique_key(dup, ["k"], "u").collect()[0].passed
    ids = spark.createDataFrame([("a", 1), ("b", None), (None, 2)], "k string, id long")
    rec = op.check_counts_reconcile(ids, ["k"], "id", "r").collect()[0]
    assert (rec.expected, rec.actual) == (2, 2)


def test_crosstab_takes_any_number_of_levels(spark):
    rows = spark.range(10_001).selectExpr("'x' AS k", "id AS level").union(spark.sql("SELECT 'y', 5L"))
    cells = op.crosstab(rows, ["k"], "level")
    assert cells.count() == 2 * 10_001 and cells.where("n = 0").count() == 10_000


def test_lookups_follow_their_file(spark, tmp_path):
    people = spark.createDataFrame([("a", "old")], "name string, place string")
    for place in ("first", "second"):
        spark.createDataFrame([("a", place)], "name string, place string").write.mode("overwrite").parquet(str(tmp_path / "fixes"))
        fixed = op.override_by_key(people, spark.read.parquet(str(tmp_path / "fixes")), "name", "place")
        assert fixed.first()["place"] == place

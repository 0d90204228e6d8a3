"""Column functions on small hand-made rows."""

from pyspark.sql import functions as F

from cohortlink import functions as fn

from .conftest import rows_of


def test_strip_removes_unicode_space_at_both_ends_only(spark):
    df = spark.createDataFrame(
        [("\tAda ",), ("  Bo  Cy ",), ("　x ",), (None,), ("   ",)], "s string")
    got = [r[0] for r in df.select(fn.strip("s")).collect()]
    assert got == ["Ada", "Bo  Cy", "x", None, ""]


def test_strip_strings_is_idempotent_and_leaves_other_types(spark):
    df = spark.createDataFrame([(1, " a\t", " b "), (2, None, "c")], "id long, x string, y string")
    once = fn.strip_strings(df)
    assert rows_of(once) == [(1, "a", "b"), (2, None, "c")]
    assert rows_of(fn.strip_strings(once)) == rows_of(once)
    assert dict(once.dtypes)["id"] == "bigint"


def test_upper_key_keeps_accents(spark):
    df = spark.createDataFrame([("őű",), ("Ádám",), (None,)], "s string")
    assert [r[0] for r in df.select(fn.upper_key("s")).collect()] == ["ŐŰ", "ÁDÁM", None]


def test_remove_literal_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("Design (angol nyelven)",), ("Design (ANGOL NYELVEN)",), ("A (angol nyelven) B",),
         ("x.(angol nyelven)",), (None,)], "s string")
    got = [r[0] for r in df.select(fn.remove_literal("s")).collect()]
    assert got == ["Design", "Design (ANGOL NYELVEN)", "A B", "x.(angol nyelven)", None]


def test_label_by_pattern_first_rule_wins_and_null_label(spark):
    df = spark.createDataFrame(
        [("2023.09.01.",), ("2021.09.01.",), ("x2022",), (None,), (" 2022.09.01.",)], "s string")
    got = [r[0] for r in df.select(
        fn.label_by_pattern("s", fn.START_TEXT_COHORTS, on_null="2022/23")).collect()]
    assert got == ["2023/24", None, None, "2022/23", None]


def test_sentinel_to_null_matches_exact_token_only(spark):
    df = spark.createDataFrame([("nan", 1), ("NAN", 2), ("banana", 3), (" nan", 4)], "s string, n long")
    assert rows_of(fn.sentinel_to_null(df)) == [(None, 1), (" nan", 4), ("NAN", 2), ("banana", 3)]


def test_integer_label_formats_whole_numbers(spark):
    df = spark.createDataFrame([(10,), (2,), (None,)], "n long")
    assert [r[0] for r in df.select(fn.integer_label("n")).collect()] == ["10", "2", None]
    halves = spark.createDataFrame([(2.5,), (3.5,)], "x double")
    assert [r[0] for r in halves.select(fn.integer_label("x")).collect()] == ["2", "4"]


def test_classify_outcome_and_presence(spark):
    df = spark.createDataFrame([(None, "I"), (1, "I"), (2, "N"), (3, None), (4, "i")],
                               "id long, d string")
    got = [r[0] for r in df.select(fn.classify_outcome("id", F.col("d") == "I")).collect()]
    assert got == ["not_applied", "admitted", "rejected", "rejected", "rejected"]
    flags = [r[0] for r in df.select(fn.presence_flag("id")).collect()]
    assert flags == [False, True, True, True, True]

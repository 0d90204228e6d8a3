"""Text cleaning expressions.

Every function here returns a Spark ``Column`` (or applies column
expressions to a DataFrame), so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The 29 characters that Python's str.strip() removes: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.  Spark's trim() only removes U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The text that marks the English-taught variant of a programme ("in English").
ENGLISH_SUFFIX = " (angol nyelven)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; inner spaces stay."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def strip_strings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip both ends of every text column (or of ``cols``).

    Other column types, inner spaces and nulls are left as they are, and the
    operation is idempotent.
    """
    targets = string_columns(df) if cols is None else cols
    return df.withColumns({c: strip(c) for c in targets})


def upper_key(c: Column | str) -> Column:
    """Unicode upper case (accents kept, ``ß`` becomes ``SS``); no stripping."""
    return F.upper(_col(c))


def remove_literal(c: Column | str, text: str = ENGLISH_SUFFIX) -> Column:
    """Delete every occurrence of ``text``, matched literally and case-sensitively."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def sentinel_to_null(df: DataFrame, token: str = "nan") -> DataFrame:
    """Null every text cell exactly equal to ``token`` (case and spaces count)."""
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(token), F.lit(None)).otherwise(F.col(c))
         for c in string_columns(df)}
    )


def integer_label(c: Column | str) -> Column:
    """Whole-number text label: ``10`` -> ``'10'``; null stays null.

    Fractional inputs round half to even, as Python's ``'{:.0f}'`` does.
    """
    return F.bround(_col(c), 0).try_cast("long").cast("string")


def calendar_date(c: Column | str) -> Column:
    """The date of a text ``YYYY.MM.DD.`` or ``YYYY-MM-DD``, outer white space ignored.

    Any other text, and a date that no calendar has, gives null.
    """
    text = strip(c)
    dated = text.rlike(r"^(?!0000)[0-9]{4}(\.[0-9]{2}\.[0-9]{2}\.|-[0-9]{2}-[0-9]{2})$")
    return F.when(dated, F.substring(F.translate(text, ".", "-"), 1, 10).try_cast("date"))


def words(c: Column | str) -> Column:
    """The parts of a text between runs of Unicode white space."""
    return F.filter(F.split(_col(c), f"[{WHITESPACE}]+"), lambda word: word != "")

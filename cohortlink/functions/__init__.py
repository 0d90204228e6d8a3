"""Column-level functions: text cleaning and labelling."""

from cohortlink.functions.labels import (
    ADMITTED, NOT_APPLIED, OUTCOMES, REJECTED, START_TEXT_COHORTS,
    classify_outcome, coalesce_keys, label_by_pattern, presence_flag,
)
from cohortlink.functions.text import (
    ENGLISH_SUFFIX, WHITESPACE, integer_label, remove_literal, sentinel_to_null,
    string_columns, strip, strip_strings, upper_key,
)

__all__ = [
    "ADMITTED", "NOT_APPLIED", "OUTCOMES", "REJECTED", "START_TEXT_COHORTS",
    "ENGLISH_SUFFIX", "WHITESPACE",
    "classify_outcome", "coalesce_keys", "label_by_pattern", "presence_flag",
    "integer_label", "remove_literal", "sentinel_to_null", "string_columns",
    "strip", "strip_strings", "upper_key",
]

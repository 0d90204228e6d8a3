"""Relational operators over DataFrames: group rules, joins, reshaping, checks."""

from cohortlink.operators.groups import (
    ambiguous_groups, collapse_subset, first_per_group, group_size, keep_unambiguous,
    keys_complete, ordered_concat, prefer_if_any, prefer_when_multiple,
)
from cohortlink.operators.joins import (
    attach_summary, keep_groups_with, link_full, link_left,
    override_by_key, remap_key,
)
from cohortlink.operators.quality import (
    audit_row, check_complete_keys, check_counts_reconcile, check_coverage, check_unique_key,
)
from cohortlink.operators.reshape import (
    count_by, count_distinct, crosstab, distinct_rows, distinct_values, fill_cells,
    key_frequencies, melt, missing_values, order_categories, row_percent,
    share_table, union_by_name,
)

__all__ = [
    "ambiguous_groups", "collapse_subset", "first_per_group", "group_size", "keep_unambiguous",
    "keys_complete", "ordered_concat", "prefer_if_any", "prefer_when_multiple",
    "attach_summary", "keep_groups_with", "link_full", "link_left",
    "override_by_key", "remap_key",
    "audit_row", "check_complete_keys", "check_counts_reconcile", "check_coverage",
    "check_unique_key",
    "count_by", "count_distinct", "crosstab", "distinct_rows", "distinct_values",
    "fill_cells", "key_frequencies", "melt", "missing_values", "order_categories",
    "row_percent", "share_table", "union_by_name",
]

"""Single-operator queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from bivouac.plans import relational
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = {
    "project_alias": relational.project_alias,
    "filter_compare": relational.filter_compare,
    "filter_year": relational.filter_year,
    "having_filter": relational.having_filter,
    "scalar_subquery_filter": relational.scalar_subquery_filter,
    "join_inner": relational.join_inner,
    "join_composite_key": relational.join_composite_key,
    "join_chain": relational.join_chain,
    "join_star": relational.join_star,
    "join_anti": relational.join_anti,
    "distinct_rows": relational.distinct_rows,
    "group_count": relational.group_count,
    "group_sum": relational.group_sum,
    "group_min_max": relational.group_min_max,
    "count_distinct": relational.count_distinct,
    "aggregate_of_aggregate": relational.aggregate_of_aggregate,
    "group_by_expression": relational.group_by_expression,
    "group_rollup": relational.group_rollup,
    "group_cube": relational.group_cube,
    "sort_ascending": relational.sort_ascending,
    "sort_descending": relational.sort_descending,
    "sort_nulls_last": relational.sort_nulls_last,
    "top_k_offset": relational.top_k_offset,
    "parse_dmy_date": relational.parse_dmy_date,
    "date_parts": relational.date_parts,
    "date_quarter": relational.date_quarter,
    "date_key": relational.date_key_of_bookings,
    "date_diff_days": relational.date_diff_days,
    "line_revenue": relational.line_revenue_of_stays,
    "cast_to_string": relational.cast_to_string,
    "coalesce_label": relational.coalesce_label,
    "case_is_null": relational.case_is_null,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = rows_of_spark(CASES[name](spark, base))
    expected = rows_of_sql(duck(base), getattr(relational, f"{name.upper()}_SQL"))
    assert_same_rows(got, expected, ordered=name in relational.ORDERED)

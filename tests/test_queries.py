"""Verify that every query with reference SQL returns the same results as that SQL."""

from __future__ import annotations

import pytest

from shoptrail.queries.catalog import QUERIES, load_reference_sql
from tests.support import (
    Result,
    ShopFolders,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_selected_params,
    started,
)

QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(odd_shop, empty_shop):
    return ShopFolders("sf0.001", odd=odd_shop, empty=empty_shop)


@pytest.fixture(scope="module")
def results(request, spark, strained, folders):
    def run_query(shop, name):
        return Result.of(
            QUERIES[name](strained if shop == "odd" else spark, folders[shop])
        )

    with started(run_query, get_selected_params(request, "shop", "name")) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("shop", ["odd", "sample", "empty"])
def test_query_matches_reference_sql(results, folders, shop, name):
    result = results[shop, name].result()
    assert_matches_sql(result, name, folders[shop])
    assert (
        result.rows or shop != "odd"
    ), "the odd shop should give every query something to find"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("shop", ["empty"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, shop, name):
    assert results[shop, name].result().rows == []


@pytest.mark.parametrize(("shop", "name"), [("odd", "all_visit_reports")])
def test_combined_visit_reports_match_individual_reports(results, folders, shop, name):
    query_by_report = {
        "category_top10": "category_top10",
        "category_top10_session_count": "hot_category_top_sessions",
        "page_flow_conversion": "page_flow_conversion",
        "page_avg_dwell": "page_avg_dwell",
    }
    result = results[shop, name].result()
    rows = [dict(zip(result.columns, row)) for row in result.rows]
    assert {row["task_id"] for row in rows} == {"all"}
    for report, query_name in query_by_report.items():
        expected = run_sql(load_reference_sql(query_name), folders[shop])
        actual_rows = [
            [row[column] for column in expected.columns]
            for row in rows
            if row["report"] == report
        ]
        assert_same_rows(actual_rows, expected.rows)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []

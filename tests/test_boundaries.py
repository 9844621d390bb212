"""Boundary condition tests on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

import pytest

from shoptrail.queries.catalog import QUERIES
from tests.shops import make_ad_record, make_visit, write_shop
from tests.support import assert_same_rows, get_selected_params, started

HOUR_MS = 3_600_000


def clicks(*records):
    """Each record is the milliseconds after 2024-01-22 08:00, and optionally user, ad and delay."""
    return [make_ad_record(offset, *record) for offset, record in enumerate(records)]


def order(user_id, time="2024-01-22 08:00:00", **fields):
    return make_visit(time=time, user_id=user_id, order_category_ids="1", **fields)


# Case name -> (query name, input tables, columns to select, expected rows).
CASES = {
    "the 51st click lists a user and the 50th does not": (
        "stream_blacklist",
        {
            "ad_click_feed": clicks(
                *[(0, "just")] * 50,
                *[(0, "more")] * 51,
                (0, "just", "2"),
                (16 * HOUR_MS, "just"),
            )
        },
        "userid was_stored",
        [("more", False)],
    ),
    "a counter lists a user when a click brings it to 100": (
        "stream_blacklist_stored_counters",
        {
            "ad_click_feed": clicks((0, "a_b", "1"), (0, "c", "1"), (0, "", "_")),
            "counter_store": [
                {
                    "hash_key": "date:user:ad:clickcount",
                    "hash_field": f"2024-01-22_{name}",
                    "amount": amount,
                }
                for name, amount in {
                    "a_b_1": 99,
                    "c_1": 98,
                    "idle_1": 500,
                    "__": 99,
                }.items()
            ],
        },
        "userid",
        [("a_b",), ("",)],
    ),
    "the interval that breaks the limit is still admitted": (
        "stream_admitted_ad_counts",
        {
            "ad_click_feed": clicks(
                *[(0,)] * 50, (5_000,), (9_999, "1", "2"), (10_000,), (10_000, "1", "3")
            )
        },
        "adid clicks",
        [("1", 51), ("2", 1)],
    ),
    "07 is not the listed user 7": (
        "blacklist_filter",
        {
            "ad_click_feed": clicks((0, "7"), (0, "07")),
            "stored_blacklist": [{"userid": "7"}],
        },
        "userid",
        [("07",)],
    ),
    "07 is not the product 7": (
        "sales_item_facts",
        {
            "user_visit_action": [
                order(1, order_product_ids="7,07,,7", pay_product_ids="7")
            ],
            "product_info": [{"product_id": 7, "product_name": "lamp"}],
        },
        "kind item quantity product_name",
        [("order", "7", 2, "lamp"), ("order", "07", 1, None), ("pay", "7", 1, "lamp")],
    ),
    "a pause of 1800 seconds continues a visit": (
        "user_visits_by_inactivity",
        {
            "user_visit_action": [
                make_visit(time=f"2024-01-05 {time}")
                for time in ("10:00:00", "10:30:00", "11:00:01")
            ]
        },
        "visit_no actions",
        [(1, 2), (2, 1)],
    ),
    "a click exactly 24 hours before an order gets its credit": (
        "ad_order_attribution",
        {
            "ad_click_feed": clicks(
                (-24 * HOUR_MS, "1", "in"),
                (-24 * HOUR_MS - 1, "2", "early"),
                (1, "3", "after"),
            ),
            "user_visit_action": [order(1), order(2), order(3)],
        },
        "adid orders",
        [("in", 1)],
    ),
    "an order converts a click for 30 minutes to the millisecond": (
        "stream_ad_order_join",
        {
            "ad_click_feed": clicks(
                (-1_800_001, "1", "a"),
                (-1_800_000, "1", "b"),
                (0, "1", "c"),
                (1, "1", "d"),
            ),
            "user_visit_action": [order(1)],
        },
        "adid converted_clicks",
        [("a", 0), ("b", 1), ("c", 1), ("d", 0)],
    ),
    "five quiet minutes exactly continue a run": (
        "stream_ad_click_sessions",
        {"ad_click_feed": clicks((0,), (300_000, "1", "2"), (600_001,))},
        "clicks ads",
        [(2, 2), (1, 1)],
    ),
    "a click that is exactly an hour late is not late": (
        "stream_ad_click_dedup",
        {
            "ad_click_feed": clicks(
                (0,), (0, "1", "1", HOUR_MS), (0, "1", "1", HOUR_MS + 1)
            )
        },
        "unique_clicks resent_clicks late_clicks",
        [(1, 1, 1)],
    ),
    "dwells cross hours, and equal times go by page": (
        "stream_page_dwell",
        {
            "user_visit_action": [
                make_visit(time=f"2024-01-05 {time}", page=page)
                for time, page in [
                    ("10:59:59", 2**63 - 1),
                    ("10:59:59", -(2**63)),
                    ("13:00:00", 3),
                    ("13:00:00", 3),
                ]
            ]
        },
        "page_id dwells max_dwell_ms",
        [(-(2**63), 1, 0), (2**63 - 1, 1, 7_201_000), (3, 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_case(case):
        query, tables, columns, _ = CASES[case]
        return (
            QUERIES[query](spark, write_shop(base_dir / query, tables))
            .select(columns.split())
            .collect()
        )

    base_dir = tmp_path_factory.mktemp("limits")
    with started(run_case, get_selected_params(request, "case")) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES)
def test_boundary_condition(results, case):
    assert_same_rows(results[(case,)].result(), CASES[case][-1])

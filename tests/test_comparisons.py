"""Tests that all product comparisons are counted without materializing the product pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from shoptrail.models import comparisons
from shoptrail.queries import learned
from shoptrail.scratch import materialize
from tests.shops import make_visit, write_shop
from tests.support import assert_same_rows


def test_large_session_is_counted_without_materializing_pairs(
    spark, tmp_path, monkeypatch
):
    """One session clicks 300 products in the two minutes around midnight, producing 89,700 comparisons."""

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    times = ["2024-01-05 23:59:00", "2024-01-06 00:01:00"]
    products = range(300)
    monkeypatch.setattr(
        "shoptrail.models.similarity.materialize", materialize_and_count
    )
    rows = [
        make_visit(
            "s", times[product % 2], click_product_id=product, click_category_id=1
        )
        for product in products
    ]
    tables = {
        "user_visit_action": rows,
        "product_info": [{"product_id": product} for product in products],
    }
    similar_df = learned.similar_products(spark, write_shop(tmp_path, tables))
    expected = [
        (product, other, 1)
        for product in products
        for other in sorted(set(range(6)) - {product})[:5]
    ]
    assert_same_rows(
        similar_df.select("product_id", "similar_product_id", "sessions").collect(),
        expected,
    )
    assert max(row_counts) <= 5 * len(products)


@pytest.mark.parametrize("pairs_at_once", [1, 500, 10**6])
def test_block_top_pairs_match_brute_force(monkeypatch, pairs_at_once):
    rng = Random(4)
    clicks = [
        (rng.randrange(6), rng.randrange(-4000, 4000, 100), rng.randrange(30))
        for _ in range(400)
    ]
    co_clicks = {
        (a, b, sid_a)
        for sid_a, ts_a, a in clicks
        for sid_b, ts_b, b in clicks
        if sid_a == sid_b and abs(ts_a - ts_b) <= 600
    }
    candidates = defaultdict(list)
    for (a, b), session_count in Counter(
        (a, b) for a, b, _ in co_clicks if a != b and a < 20
    ).items():
        candidates[a, session_count].append(b)
    expected = [
        (a, b, b % 7 / 7, session_count, 1 if rank else max(1, len(candidate_ids) - 1))
        for (a, session_count), candidate_ids in candidates.items()
        for rank, b in enumerate(sorted(candidate_ids, key=lambda b: (-(b % 7), b))[:2])
    ]

    rows = [
        (session_id, ts, 0, product, product % 7 / 7, product < 20)
        for session_id, ts, product in clicks
    ]
    block = pa.table(
        [list(column) for column in zip(*rows)],
        "trail first length product_id share is_own".split(),
    )
    monkeypatch.setattr(comparisons, "PAIRS_AT_ONCE", pairs_at_once)
    assert_same_rows(
        zip(
            *pa.concat_tables(comparisons._compare_block(block, 2)).to_pydict().values()
        ),
        expected,
    )

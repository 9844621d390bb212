"""Tests that approximate queries and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from shoptrail.jobs.visit_log import write_session_sample
from shoptrail.plans.sessions import sample_by_start_hour
from shoptrail.queries import ads, files, live, visits
from shoptrail.sources.tables import read_visits
from tests.shops import make_ad_record, make_visit, write_shop
from tests.support import assert_same_rows, data_folder, run_sql


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    """Write a dataset with few pages and ads but enough distinct users to force every sketch into estimation mode."""
    rng = Random(1)
    tables = {
        "user_visit_action": [
            make_visit(
                f"s{i // 4}",
                f"2024-01-05 10:{rng.randrange(60):02d}:{rng.randrange(60):02d}",
                i % 2,
                user_id=rng.randrange(90_000),
            )
            for i in range(100_000)
        ],
        "ad_click_feed": [
            make_ad_record(i, i * 1_000, str(rng.randrange(150_000)), str(i % 2))
            for i in range(240_000)
        ],
        "text_lines": [
            {
                "file_name": "f",
                "line_no": i,
                "line": " ".join(str(int(9 ** (6 * rng.random()))) for _ in range(10)),
            }
            for i in range(25_000)
        ],
    }
    return write_shop(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["odd", "crowded", "sample"])
def shop(request):
    return (
        data_folder("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_shop")
    )


def assert_distinct_counts_close(estimated, exact):
    """Assert that the distinct count in the last column is within tolerance and all other columns match exactly."""
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - exact_count), exact_count)
        for key, exact_count in exact.items()
    ]
    assert all(error <= max(3, 0.15 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(2, 0.05 * exact_count) for error, exact_count in errors
    ) >= 0.99 * len(errors)


def test_daily_visitors(spark, shop):
    sql = """WITH ${shared/visits} SELECT action_date, page_id, count(*), count(DISTINCT user_id) FROM visits
             WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND sec IS NOT NULL GROUP BY ALL"""
    assert_distinct_counts_close(
        visits.approx_page_daily_visitors(spark, shop).collect(),
        run_sql(sql, shop).rows,
    )


def test_ad_reach(spark, shop):
    sql = """WITH ${shared/ad_clicks},
             dated AS (SELECT *, min(click_date) OVER (PARTITION BY adid, userid) AS first_date FROM ad_clicks)
             SELECT adid, click_date, count(*), sum(count(DISTINCT userid) FILTER (click_date = first_date))
                    OVER (PARTITION BY adid ORDER BY click_date)
             FROM dated GROUP BY adid, click_date"""
    assert_distinct_counts_close(
        live.stream_approx_ad_reach(spark, shop).collect(), run_sql(sql, shop).rows
    )


def test_dwell_quantiles(spark, shop):
    sql = "WITH ${shared/dwells} SELECT page_id, list(dwell_ms) FROM dwells WHERE dwell_ms IS NOT NULL GROUP BY ALL"
    dwell_times = dict(run_sql(sql, shop).rows)
    rows = visits.approx_dwell_quantiles(spark, shop).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(page, len(values)) for page, values in dwell_times.items()],
    )
    for page, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in dwell_times[page]
            assert (
                sum(dwell_ms < estimate for dwell_ms in dwell_times[page])
                <= (quantile + 0.01) * count
            )
            assert (
                sum(dwell_ms <= estimate for dwell_ms in dwell_times[page])
                >= (quantile - 0.01) * count
            )


def test_audience_overlap(spark, shop):
    sql = """WITH ${shared/ad_clicks} SELECT adid, list(DISTINCT userid) FROM ad_clicks
             GROUP BY adid ORDER BY count(*) DESC, adid LIMIT 20"""
    audiences = {ad: set(users) for ad, users in run_sql(sql, shop).rows}
    rows = ads.approx_ad_audience_overlap(spark, shop).collect()
    assert_same_rows([row[:2] for row in rows], combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in rows:
        tolerance = 2 + 0.06 * len(audiences[a] | audiences[b])
        assert abs(union_size - len(audiences[a] | audiences[b])) <= tolerance
        assert abs(intersection_size - len(audiences[a] & audiences[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_frequent_words(spark, shop):
    exact = dict(run_sql("${word_count}", shop).rows)
    total = sum(exact.values())
    estimated = dict(files.approx_frequent_words(spark, shop).collect())
    assert {
        word for word, count in exact.items() if count >= total / 1000
    } <= estimated.keys()
    for word, count in estimated.items():
        assert exact[word] >= total / 2000 >= abs(count - exact[word])


def test_stratified_sample_selects_ten_percent_of_sessions_per_hour_with_all_rows(
    spark, shop, tmp_path
):
    sessions = run_sql(
        "SELECT session_id, start_time[:13], actions FROM (${session_summary})", shop
    ).rows
    sample = write_session_sample(
        read_visits(spark, shop), 1, str(tmp_path / "sample")
    ).collect()

    assert set(map(tuple, sample)) <= set(sessions)
    quotas = {
        hour: math.ceil(count / 10)
        for hour, count in Counter(hour for _, hour, _ in sessions).items()
    }
    assert Counter(row.start_hour for row in set(sample)) == quotas
    long_session_ratios = [
        sum(row[2] >= 5 for row in rows) / len(rows) for rows in (sample, sessions)
    ]
    assert long_session_ratios[0] == pytest.approx(
        long_session_ratios[1], abs=2 / math.sqrt(len(sample))
    )
    output_counts_df = (
        spark.read.parquet(str(tmp_path / "sample")).groupBy("session_id").count()
    )
    assert_same_rows(
        output_counts_df.collect(), [(row.session_id, row.actions) for row in sample]
    )


def test_sample_is_deterministic_for_given_seed(spark, strained, odd_shop):
    sample = set(sample_by_start_hour(read_visits(spark, odd_shop), 1).collect())
    assert sample == set(
        sample_by_start_hour(
            read_visits(strained, odd_shop).repartition(5), 1
        ).collect()
    )
    assert sample != set(
        sample_by_start_hour(read_visits(spark, odd_shop), 2).collect()
    )

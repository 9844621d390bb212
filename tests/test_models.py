"""Evaluate the models against simple baselines on held-out data and check for target leakage."""

from __future__ import annotations

from collections import Counter
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest

from shoptrail.models.rhythm import forecast_for_alerts, detect_anomalies
from shoptrail.models.similarity import similar_products
from shoptrail.queries import learned, live
from shoptrail.queries.catalog import QUERIES
from shoptrail.queries.learned import TRAINING_CUTOFF
from shoptrail.sinks.store import Store
from shoptrail.sources.tables import read_table, watch_folder
from shoptrail.streaming.anomalies import TrendAnomalies
from tests.shops import make_ad_record, odd_tables, make_visit, write_shop, write_table
from tests.support import (
    Result,
    ShopFolders,
    assert_same_rows,
    data_folder,
    run_sql,
    get_selected_params,
    started,
)

HOUR_MS = 3_600_000

on_both_shops = pytest.mark.parametrize("shop", ["sample", "odd"])


@pytest.fixture(scope="module")
def folders(odd_shop):
    return ShopFolders("sf0.1", odd=odd_shop)


@pytest.fixture(scope="module")
def results(request, spark, strained, folders):
    def run(shop, query):
        return Result.of(
            QUERIES[query](strained if shop == "odd" else spark, folders[shop])
        )

    with started(run, get_selected_params(request, "shop", "query")) as futures:
        yield futures


@pytest.fixture
def result(results, shop, query) -> Result:
    return results[shop, query].result()


@pytest.fixture
def sql(folders, shop):
    return lambda statement: run_sql(
        statement.replace("$cutoff", f"'{TRAINING_CUTOFF}'"), folders[shop]
    )


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


@on_both_shops
@pytest.mark.parametrize("query", ["next_page_prediction"])
def test_next_page_accuracy_meets_most_frequent_successor_baseline(result, sql, shop):
    holdout_sql = """WITH ${shared/dwells} SELECT session_id, step_no, page_id, next_page_id FROM dwells
               WHERE action_time >= $cutoff AND next_page_id IS NOT NULL"""
    assert_same_rows([row[:4] for row in result.rows], sql(holdout_sql).rows)
    predictions = result.frame
    assert predictions.predicted_page_id.notna().all()
    if shop == "sample":
        baseline_sql = """WITH ${shared/dwells} SELECT page_id, next_page_id FROM dwells
                       WHERE action_time::TIMESTAMP + to_milliseconds(dwell_ms) < $cutoff GROUP BY page_id, next_page_id
                       QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, next_page_id) = 1"""
        baseline_accuracy = (
            predictions.page_id.map(dict(sql(baseline_sql).rows))
            == predictions.next_page_id
        ).mean()
        assert (
            predictions.predicted_page_id == predictions.next_page_id
        ).mean() >= baseline_accuracy - 0.01


@on_both_shops
@pytest.mark.parametrize("query", ["session_order_propensity"])
def test_propensity_ranks_converting_sessions_higher(result, sql, shop):
    labels_sql = """WITH ${shared/visits}
                  SELECT session_id, coalesce(max(sec) FILTER (kind = 'order') > min(sec) + 60, false) FROM visits
                  WHERE session_id IS NOT NULL AND sec IS NOT NULL GROUP BY ALL HAVING min(action_time) >= $cutoff"""
    assert_same_rows([row[:2] for row in result.rows], sql(labels_sql).rows)
    assert result.frame.score.between(0, 1).all()
    if shop == "sample":
        assert area_under_roc(result.frame.score, result.frame.ordered) >= 0.66


@pytest.mark.parametrize(("shop", "query"), [("odd", "session_order_propensity")])
def test_propensity_ignores_events_after_first_minute(result, strained, tmp_path):
    orders = [
        make_visit(session, "2024-02-01 00:00:00", order_category_ids="1")
        for session, _, _ in result.rows
    ]
    tables = {
        **odd_tables(),
        "user_visit_action": odd_tables()["user_visit_action"] + orders,
    }
    rescored_rows = learned.session_order_propensity(
        strained, write_shop(tmp_path, tables)
    ).collect()
    assert all(row.ordered for row in rescored_rows)
    original_scores = {session: score for session, _, score in result.rows}
    assert {row.session_id: row.score for row in rescored_rows} == pytest.approx(
        original_scores, abs=1e-9
    )


@on_both_shops
@pytest.mark.parametrize("query", ["ad_fraud_scores"])
def test_fraud_scores_rank_held_out_fraudulent_users_higher(result, sql, shop):
    users_sql = "WITH ${shared/ad_clicks} SELECT userid, count(*), userid[-1] IN ('0', '1', '2') FROM ad_clicks GROUP BY 1"
    assert_same_rows([row[:3] for row in result.rows], sql(users_sql).rows)
    assert result.frame.score.between(0, 1).all()
    if shop == "sample":
        labeled_holdout = result.frame.query("held_out").merge(
            sql("FROM ad_fraud_labels").frame
        )
        assert (
            area_under_roc(labeled_holdout.score, labeled_holdout.is_fraud == 1) >= 0.92
        )


@pytest.mark.parametrize(("shop", "query"), [("odd", "ad_fraud_scores")])
def test_fraud_scores_ignore_held_out_labels(result, strained, tmp_path):
    labels = [
        (
            {**label, "is_fraud": 1 - label["is_fraud"]}
            if label["userid"][-1] in "012"
            else label
        )
        for label in odd_tables()["ad_fraud_labels"]
    ]
    rescored_df = learned.ad_fraud_scores(
        strained, write_shop(tmp_path, {**odd_tables(), "ad_fraud_labels": labels})
    )
    assert_same_rows(rescored_df.collect(), result.rows)


@on_both_shops
@pytest.mark.parametrize("query", ["product_recommendations"])
def test_recommendations_are_unseen_and_beat_popularity_baseline(result, sql, shop):
    clicks_sql = """WITH ${shared/visits} SELECT user_id, list(click_product_id) FROM visits
                WHERE user_id IS NOT NULL AND click_product_id <> -1 AND sec IS NOT NULL AND action_time """
    seen = {
        user: set(ids) for user, ids in sql(f"{clicks_sql} < $cutoff GROUP BY 1").rows
    }
    holdout = {
        user: set(ids) for user, ids in sql(f"{clicks_sql} >= $cutoff GROUP BY 1").rows
    }
    popularity = Counter(product for products in seen.values() for product in products)
    rankings = {user: {} for user in seen}
    for user, rank, product in result.rows:
        rankings[user][product] = rank

    for user, recommended in rankings.items():
        assert sorted(recommended.values()) == list(
            range(1, min(10, len(popularity) - len(seen[user])) + 1)
        )
        assert all(
            product in popularity and product not in seen[user]
            for product in recommended
        )
    if shop == "sample":
        most_popular = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline = {
            user: list(islice((p for p in most_popular if p not in seen[user]), 10))
            for user in seen
        }
        hits = [
            sum(not holdout.get(user, set()).isdisjoint(recs[user]) for user in seen)
            for recs in (rankings, baseline)
        ]
        assert hits[0] >= 1.1 * hits[1]


@on_both_shops
@pytest.mark.parametrize("query", ["user_interest_segments"])
def test_segments_have_low_within_cluster_variance(result, sql, shop):
    clicks = sql(
        "SELECT user_id, click_category_id FROM user_visit_action WHERE click_category_id <> -1"
    ).frame
    counts = pd.crosstab(clicks.user_id.astype("Int64"), clicks.click_category_id)
    counts = counts[counts.sum(axis=1) >= 5]
    users = result.frame.set_index("user_id").sort_index()
    assert users.clicks.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    segments = users.segment.to_numpy()
    segment_ids, assignments = np.unique(segments, return_inverse=True)
    distances = np.array(
        [
            ((profiles - profiles[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in segment_ids
        ]
    )
    assigned_distances = distances[assignments, range(len(assignments))]
    assert set(segment_ids) <= set(range(8))
    assert (assigned_distances <= distances.min(axis=0) + 1e-12).mean() >= 0.95
    if shop == "sample":
        assert len(segment_ids) == 8
        assert (
            assigned_distances.sum()
            <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize(("shop", "query"), [("odd", "user_interest_segments")])
def test_segments_are_independent_of_row_order(result, spark, tmp_path):
    reversed_dir = write_shop(
        tmp_path, {"user_visit_action": odd_tables()["user_visit_action"][::-1]}
    )
    assert_same_rows(
        learned.user_interest_segments(spark, reversed_dir).collect(), result.rows
    )


@on_both_shops
@pytest.mark.parametrize("query", ["area_click_forecast"])
def test_forecast_accuracy_meets_previous_day_baseline(result, sql, shop):
    hourly_sql = """WITH ${shared/ad_clicks}, target AS (SELECT epoch_us(max(arrived_at)) // 86400000000 FROM ad_click_feed)
                SELECT area, ts_ms // 3600000 - 24 * (FROM target), count(*) FROM ad_clicks GROUP BY 1, 2"""
    clicks = Counter(
        {(area, hour): count for area, hour, count in sql(hourly_sql).rows}
    )
    areas = sql("SELECT DISTINCT area FROM city_info WHERE area IS NOT NULL").frame.area
    expected = [
        (area, hour, clicks[area, hour]) for area in areas for hour in range(24)
    ]
    assert_same_rows([row[:3] for row in result.rows], expected)
    assert result.frame.forecast.between(0, clicks.total()).all()
    if shop == "sample":
        baseline_error = sum(
            abs(actual - clicks[area, hour - 24]) for area, hour, actual in expected
        )
        assert (
            sum(abs(actual - forecast) for _, _, actual, forecast in result.rows)
            <= 1.05 * baseline_error
        )


def test_forecast_excludes_target_day_from_training(spark, tmp_path):
    days = [0, 0, 1, 1, *[2] * 90]
    feed = [
        make_ad_record(offset, day * 24 * HOUR_MS) for offset, day in enumerate(days)
    ]
    data_dir = write_shop(
        tmp_path, {"ad_click_feed": feed, "city_info": [{"city_id": 1, "area": "n"}]}
    )
    assert_same_rows(
        learned.area_click_forecast(spark, data_dir).where("forecast > 0").collect(),
        [("n", 8, 90, 2.0)],
    )


def test_forecast_uses_multi_week_history_and_ignores_invalid_records(spark, tmp_path):
    def run_forecast(name, feed):
        data_dir = write_shop(
            tmp_path / name,
            {"ad_click_feed": feed, "city_info": [{"city_id": 1, "area": "n"}]},
        )
        return dict(
            learned.area_click_forecast(spark, data_dir)
            .select("hour_of_day", "forecast")
            .collect()
        )

    hours = [24 * day for day in range(21)] * 20 + [
        24 * day + 5 for day in range(10)
    ] * 20
    feed = [make_ad_record(offset, hour * HOUR_MS) for offset, hour in enumerate(hours)]
    old_record = make_ad_record(len(feed), -90 * 24 * HOUR_MS)
    invalid_records = [
        {**old_record, "value": None},
        {**old_record, "record_offset": -1, "value": "1705910400 n a 1 1"},
    ]
    clean_forecast = run_forecast("clean", feed)
    assert clean_forecast[8] == pytest.approx(20) and 5 < clean_forecast[13] < 10
    assert run_forecast("junk", feed + invalid_records) == pytest.approx(clean_forecast)


@on_both_shops
@pytest.mark.parametrize("query", ["similar_products"])
def test_similar_products_are_ranked_and_exclude_self_matches(result, sql, shop):
    pairs = result.frame.sort_values(["product_id", "ranking"])
    assert (pairs.product_id != pairs.similar_product_id).all()
    assert not pairs.duplicated(["product_id", "similar_product_id"]).any()
    assert pairs.similar_product_id.isin(
        sql("FROM product_info").frame.product_id
    ).all()
    assert (pairs.ranking == pairs.groupby("product_id").cumcount() + 1).all()
    assert pairs.similarity.between(0, 1).all()
    assert not (pairs.groupby("product_id").similarity.diff() > 0).any()


@pytest.mark.parametrize(
    ("table", "least_gain"), [("user_visit_action", 1.0), ("catalogue_clicks", 1.5)]
)
def test_similar_products_meet_popularity_baseline_on_held_out_pairs(
    spark, table, least_gain
):
    data_dir = data_folder("sf0.1")
    train_df = read_table(spark, data_dir, table).where(
        f"action_time < '{TRAINING_CUTOFF}'"
    )
    similar_df = similar_products(train_df, read_table(spark, data_dir, "product_info"))
    predicted = set(
        map(tuple, similar_df.select("product_id", "similar_product_id").collect())
    )
    baseline_sql = f"""
        WITH filed AS (
            SELECT click_product_id AS id, coalesce(click_category_id, -1) AS under, count(DISTINCT session_id) AS n
            FROM {table} WHERE action_time < '{TRAINING_CUTOFF}' AND id IN (SELECT product_id FROM product_info)
            GROUP BY 1, 2 HAVING n > 0),
        products AS (
            SELECT id, first(under ORDER BY under = -1, n DESC, under) AS category, sum(n) AS audience
            FROM filed GROUP BY id)
        SELECT own.id, other.id
        FROM products own JOIN products other ON own.category = other.category AND own.id <> other.id
        QUALIFY row_number() OVER (PARTITION BY own.id ORDER BY other.audience DESC, other.id) <= 5"""
    holdout_sql = f"""SELECT click_product_id AS product, lead(click_product_id)
                       OVER (PARTITION BY session_id, click_category_id ORDER BY action_time, click_product_id) AS other
                FROM {table} WHERE click_product_id <> -1 AND action_time >= '{TRAINING_CUTOFF}'
                QUALIFY product <> other"""
    holdout_pairs = run_sql(holdout_sql, data_dir).rows
    baseline = set(run_sql(baseline_sql, data_dir).rows)
    hits, baseline_hits = (
        sum(pair in candidates for pair in holdout_pairs)
        for candidates in (predicted, baseline)
    )
    assert hits >= least_gain * baseline_hits


def test_co_clicked_products_rank_first(spark, tmp_path):
    """Products 2n and 2n + 1 form a pair. Each session clicks one such pair and one random product."""
    rng, rows = Random(1), []
    for session in range(200):
        paired_product = rng.randrange(20)
        for second, product in enumerate(
            [paired_product, rng.randrange(20), paired_product ^ 1]
        ):
            time = f"2024-01-05 10:00:0{second}"
            rows.append(
                make_visit(
                    f"s{session}", time, click_product_id=product, click_category_id=1
                )
            )
    tables = {
        "user_visit_action": rows,
        "product_info": [{"product_id": product} for product in range(20)],
    }
    nearest_df = learned.similar_products(spark, write_shop(tmp_path, tables)).where(
        "ranking = 1"
    )
    assert_same_rows(
        nearest_df.select("product_id", "similar_product_id").collect(),
        [(p, p ^ 1) for p in range(20)],
    )


def test_all_products_clicked_within_ten_minutes_are_paired(spark, tmp_path):
    clicks = [
        *((product, 590 + product) for product in range(12)),
        (0, 5),
        (12, 1190),
        (13, 1201),
        (14, 1802),
        (15, 0),
    ]
    times = [
        (product, f"2024-01-05 10:{second // 60:02}:{second % 60:02}")
        for product, second in clicks
    ]
    rows = [
        make_visit("s", time, click_product_id=product, click_category_id=1)
        for product, time in times * 2
    ]
    tables = {
        "user_visit_action": rows,
        "product_info": [{"product_id": product} for product in range(16)],
    }
    data_dir = write_shop(tmp_path, tables)
    similar_df = similar_products(
        *(read_table(spark, data_dir, table) for table in tables), count=15
    ).where("sessions > 0")
    expected = {
        (a, b, 1)
        for a, time_a in clicks
        for b, time_b in clicks
        if a != b and abs(time_a - time_b) <= 600
    }
    assert_same_rows(
        similar_df.select("product_id", "similar_product_id", "sessions").collect(),
        list(expected),
    )


def test_alerts_detect_injected_anomalies_regardless_of_batching(spark, tmp_path):
    """Two ads get three times as many clicks by day as by night; one surges on day three, the other drops to zero."""
    rng, feed = Random(2), []
    for hour in range(80):
        for ad in "12":
            baseline_clicks = (90 if hour % 24 < 12 else 30) + rng.randint(-6, 6)
            for click in range(
                {(62, "1"): 110, (75, "2"): 0}.get((hour, ad), baseline_clicks)
            ):
                feed.append(
                    make_ad_record(len(feed), hour * HOUR_MS + click * 30_000, ad=ad)
                )
    # A burst arriving a day late is a surge in its event-time hour. Future-dated and malformed records raise no alert.
    feed += [
        make_ad_record(len(feed) + i, 50 * HOUR_MS, lag_ms=24 * HOUR_MS)
        for i in range(500)
    ]
    feed += [
        make_ad_record(len(feed) + i, 70 * HOUR_MS, lag_ms=-24 * HOUR_MS)
        for i in range(500)
    ]
    feed += [
        {**make_ad_record(len(feed) + i, 0), "value": value}
        for i, value in enumerate([None, "", "soon n a 1 1"])
    ]
    expected = [
        ("2024-01-24 10", "1", "surge"),
        ("2024-01-24 22", "1", "surge"),
        ("2024-01-25 11", "2", "drop"),
    ]

    single_batch_alerts = live.stream_ad_trend_anomalies(
        spark, write_shop(tmp_path / "shop", {"ad_click_feed": feed})
    ).collect()
    assert (
        sorted(
            (alert.click_hour, alert.adid, alert.kind) for alert in single_batch_alerts
        )
        == expected
    )
    for batch_id, records in enumerate([feed[:7_900], feed[9_000:], feed[7_900:9_000]]):
        write_table(tmp_path / f"feed/{batch_id}.parquet", "ad_click_feed", records)
        job = TrendAnomalies(Store(spark, str(tmp_path / "store")))
        incremental_df = job.catch_up(
            watch_folder(spark, str(tmp_path / "feed"), "ad_click_feed")
        )
    assert_same_rows(incremental_df.collect(), single_batch_alerts)


def test_late_clicks_retract_drop_alert(spark, tmp_path):
    def process_batch(file_name, records):
        write_table(tmp_path / "feed" / file_name, "ad_click_feed", records)
        job = TrendAnomalies(Store(spark, str(tmp_path / "store")))
        alerts_df = job.catch_up(
            watch_folder(spark, str(tmp_path / "feed"), "ad_click_feed")
        )
        return alerts_df.select("click_hour", "kind").collect()

    on_time = [make_ad_record(n, n * 60_000) for n in range(56 * 60) if n // 60 != 52]
    delayed = [
        make_ad_record(n, n * 60_000, lag_ms=(56 * 60 - n) * 60_000)
        for n in range(52 * 60, 53 * 60)
    ]
    assert process_batch("0.parquet", on_time) == [("2024-01-24 12", "drop")]
    assert process_batch("1.parquet", delayed) == []


def test_surge_does_not_trigger_drop_alert_next_day(spark):
    hourly_df = spark.range(96).selectExpr(
        "'n' AS area", "'1' AS adid", "id AS hour", "if(id = 60, 900, 20) AS clicks"
    )
    steady_ads_df = spark.range(96).selectExpr("'n'", "'2'", "id", "2000")
    hourly_df = hourly_df.union(steady_ads_df)
    series_keys = ["area", "adid"]
    alerts_df = detect_anomalies(
        hourly_df,
        forecast_for_alerts(hourly_df, series_keys, ["area"], 0, range(96)),
        series_keys,
        0,
    )
    assert alerts_df.select("adid", "hour", "kind").collect() == [("1", 60, "surge")]

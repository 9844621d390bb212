"""Tests that streaming jobs call Python once per shard, not per user or session, and isolate keys within a shard."""

from __future__ import annotations

from shoptrail.sinks.store import Store
from shoptrail.sources.tables import watch_folder
from shoptrail.streaming.ad_orders import AdOrderJoin
from shoptrail.streaming.click_runs import ClickSessionization
from shoptrail.streaming.visits import PageDwellJob
from tests.shops import make_ad_record, make_visit, write_table
from tests.support import assert_same_rows

FEED = "ad_click_feed"
VISITS = "user_visit_action"


def make_file_stream(spark, base_dir, table, *batches):
    for batch_index, rows in enumerate(batches):
        write_table(base_dir / table / f"{batch_index}.parquet", table, rows)
    return watch_folder(spark, str(base_dir / table), table, files_per_batch=1)


def run_and_count_state_rows(job, source_df) -> int:
    query = job.start(source_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return max(
        state.numRowsTotal
        for progress in query.recentProgress
        for state in progress.stateOperators
    )


def test_order_join_shares_state_among_users(spark, tmp_path):
    """All users click at 08:00. One third order exactly at the join window's end, and one third a second after it."""
    clicks = [make_ad_record(user, 0, str(user)) for user in range(900)]
    order_times = {user: f"2024-01-22 08:30:0{user % 2}" for user in range(600)}
    orders = [
        make_visit(time=time, user_id=user, order_category_ids="1")
        for user, time in order_times.items()
    ]
    feed_df = make_file_stream(spark, tmp_path, FEED, clicks[:200], clicks[200:])
    visits_df = make_file_stream(
        spark, tmp_path, VISITS, orders[100:400], orders[:100] + orders[400:]
    )
    job = AdOrderJoin(Store(spark, str(tmp_path / "store")))
    assert (
        run_and_count_state_rows(job, AdOrderJoin.both_feeds(feed_df, visits_df)) <= 64
    )
    assert job.result().collect() == [("1", 900, 300)]


def test_order_join_retains_all_clicks_for_hot_key(spark, tmp_path):
    clicks = [
        make_ad_record(offset, 1000 * (offset // 50), ad=str(offset % 50))
        for offset in range(120_000)
    ]
    order = make_visit(time="2024-01-22 08:35:00", order_category_ids="1")
    feed_df = make_file_stream(spark, tmp_path, FEED, clicks)
    visits_df = make_file_stream(spark, tmp_path, VISITS, [order])
    result_df = AdOrderJoin(Store(spark, str(tmp_path / "store"))).catch_up(
        AdOrderJoin.both_feeds(feed_df, visits_df)
    )
    assert_same_rows(result_df.collect(), [(str(ad), 2400, 1801) for ad in range(50)])


def test_click_sessionization_shares_state_among_users(spark, tmp_path):
    first_batch = [make_ad_record(user, 0, str(user)) for user in range(4200)]
    second_batch = [
        make_ad_record(4200 + user, 1000, str(user), ad="2") for user in range(200)
    ]
    job = ClickSessionization(Store(spark, str(tmp_path / "store")))
    assert (
        run_and_count_state_rows(
            job, make_file_stream(spark, tmp_path, FEED, first_batch, second_batch)
        )
        <= 4096
    )
    expected = [
        (str(user), 2, 2) if user < 200 else (str(user), 1, 1) for user in range(4200)
    ]
    assert_same_rows(job.result().select("userid", "clicks", "ads").collect(), expected)


def test_page_dwell_job_shares_state_among_sessions(spark, tmp_path):
    """In every session, duplicate views of page 2 arrive late and fall between two views in different hours."""

    def make_page_views(*events):
        return [
            make_visit(f"s{session}", f"2024-01-05 {time}", page)
            for session in range(1500)
            for time, page in events
        ]

    first_batch = make_page_views(("10:59:00", 1), ("11:01:00", 3))
    late_batch = make_page_views(("10:59:50", 2), ("10:59:50", 2))
    job = PageDwellJob(Store(spark, str(tmp_path / "store")))
    assert (
        run_and_count_state_rows(
            job, make_file_stream(spark, tmp_path, VISITS, first_batch, late_batch)
        )
        <= 1024 + 2 * 16
    )
    assert_same_rows(
        job.result().collect(),
        [(1, 1500, 1500 * 50_000, 50_000), (2, 3000, 1500 * 70_000, 70_000)],
    )

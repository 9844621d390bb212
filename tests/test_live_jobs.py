"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.queries.catalog import QUERIES, load_reference_sql
from shoptrail.sinks.store import Store
from shoptrail.sources.tables import read_table, watch_folder
from shoptrail.streaming.ad_counts import (
    COUNTERS,
    TOP_ADS_JSON,
    AdReach,
    CityAdCounts,
    CityAdIncrements,
    TopAds,
)
from shoptrail.streaming.ad_orders import AdOrderJoin
from shoptrail.streaming.all_ad_reports import AllAdReports
from shoptrail.streaming.archive import (
    LATE_CLICKS,
    UNIQUE_CLICKS,
    Archive,
    ClickDeduplication,
)
from shoptrail.streaming.blacklists import (
    USER_AD_CLICKS,
    AllowedClickCounts,
    Blacklist,
    CounterBlacklist,
)
from shoptrail.streaming.click_runs import ClickSessionization
from shoptrail.streaming.files import REJECTED_LINES, FilePackingJob, PhoneTrafficJob
from shoptrail.streaming.job import REJECTED_AD_RECORDS, StreamingJob, StoreJob
from shoptrail.streaming.relay import RelayJob
from shoptrail.streaming.trends import ClickTrendJob, EventTimeTrendJob
from shoptrail.streaming.visits import DailyTopCategoriesJob, PageDwellJob
from tests.shops import make_ad_record, odd_tables, make_visit, write_table
from tests.support import (
    Result,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_selected_params,
    started,
)

FEED = "ad_click_feed"
VISITS = "user_visit_action"
BATCHES = 4
PACK_BYTES = 1_000_000

# Query name -> (job factory, streaming source tables, initial state tables).
JOBS = {
    "stream_all_ad_reports": (
        AllAdReports,
        [FEED],
        ["stored_blacklist", "counter_store"],
    ),
    "stream_page_dwell": (PageDwellJob, [VISITS], []),
    "stream_ad_click_sessions": (ClickSessionization, [FEED], []),
    "stream_ad_order_join": (AdOrderJoin, [FEED, VISITS], []),
    "stream_blacklist": (Blacklist, [FEED], ["stored_blacklist"]),
    "stream_blacklist_stored_counters": (
        CounterBlacklist,
        [FEED],
        ["stored_blacklist", "counter_store"],
    ),
    "stream_admitted_ad_counts": (AllowedClickCounts, [FEED], ["stored_blacklist"]),
    "stream_area_city_ad_counts": (CityAdCounts, [FEED], []),
    "stream_area_city_ad_increments": (CityAdIncrements, [FEED], ["counter_store"]),
    "stream_area_ad_top3": (TopAds, [FEED], []),
    "stream_click_trend": (ClickTrendJob, [FEED], []),
    "stream_click_trend_event_time": (EventTimeTrendJob, [FEED], []),
    "stream_ad_archive": (Archive, [FEED], []),
    "stream_ad_topic_relay": (
        lambda store: RelayJob(store, f"{store.root.uri}/relayed"),
        [FEED],
        [],
    ),
    "stream_ad_click_dedup": (ClickDeduplication, [FEED], []),
    "stream_approx_ad_reach": (AdReach, [FEED], []),
    "stream_category_top10": (DailyTopCategoriesJob, [VISITS], []),
    "stream_phone_traffic_totals": (PhoneTrafficJob, ["flow_log"], []),
    "stream_small_file_packing": (
        lambda store: FilePackingJob(store, PACK_BYTES),
        ["small_files"],
        [],
    ),
}
COPYING_JOBS = ("stream_ad_archive", "stream_ad_topic_relay")


class FailingStore(Store):
    """Store that fails after writing batch 1, either before or after the commit."""

    def __init__(self, spark, path, commits_first):
        super().__init__(spark, path)
        self.commits_first = commits_first

    def apply(self, write_fn, writer=None, batch=0, origin=None):
        def write_and_fail():
            write_fn()
            raise OSError("planned failure")

        if batch != 1:
            return super().apply(write_fn, writer, batch, origin)
        super().apply(
            write_fn if self.commits_first else write_and_fail, writer, batch, origin
        )
        raise OSError("planned failure")


def run_with_restarts(spark, data_dir: str, work_dir: Path, query: str) -> StreamingJob:
    """Run a job on randomly ordered input across restarts, injecting two failures if it is a StoreJob."""
    make_job, stream_tables, state_tables = JOBS[query]
    shuffled = {
        table: Random(3).sample(odd_tables()[table], len(odd_tables()[table]))
        for table in stream_tables
    }

    def write_batches(*batch_ids):
        for table, rows in shuffled.items():
            for batch_id in batch_ids:
                write_table(
                    work_dir / table / f"{batch_id}.parquet",
                    table,
                    rows[batch_id::BATCHES],
                )

    def run(store):
        job = make_job(
            store, *[read_table(spark, data_dir, table) for table in state_tables]
        )
        sources = [
            watch_folder(spark, str(work_dir / table), table, files_per_batch=1)
            for table in stream_tables
        ]
        job.catch_up(
            AdOrderJoin.both_feeds(*sources) if len(sources) == 2 else sources[0]
        )
        return job

    store_path = str(work_dir / "store")
    write_batches(0)
    first_job = run(Store(spark, store_path))
    write_batches(1)
    for commits_first in (False, True) if isinstance(first_job, StoreJob) else ():
        with pytest.raises(StreamingQueryException, match="planned failure"):
            run(FailingStore(spark, store_path, commits_first))
    write_batches(*range(2, BATCHES))
    return run(Store(spark, store_path))


@pytest.fixture(scope="module")
def replays(request, strained, odd_shop, tmp_path_factory):
    def run(query):
        return run_with_restarts(strained, odd_shop, base_dir / query, query)

    base_dir = tmp_path_factory.mktemp("live")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("shoptrail.sinks.store.FOLDERS_PER_MERGE", 2)
        with started(run, get_selected_params(request, "query")) as futures:
            yield futures


@pytest.fixture
def job(replays, query):
    return replays[(query,)].result()


@pytest.mark.parametrize(
    "query", [query for query in JOBS if load_reference_sql(query)]
)
def test_result_matches_reference_across_batches_and_failures(job, query, odd_shop):
    assert_matches_sql(Result.of(job.result()), query, odd_shop)


@pytest.mark.parametrize(
    "query",
    [query for query in JOBS if FEED in JOBS[query][1] and query not in COPYING_JOBS],
)
def test_invalid_ad_records_are_quarantined_exactly_once(job, odd_shop):
    columns = "partition_id, record_offset, value, reject_reason"
    sql = f"WITH ${{shared/ad_clicks}} SELECT {columns} FROM ad_records WHERE reject_reason IS NOT NULL"
    rejected_df = job.store.read(REJECTED_AD_RECORDS).select(columns.split(", "))
    assert_same_rows(rejected_df.collect(), run_sql(sql, odd_shop).rows)


@pytest.mark.parametrize("query", ["stream_phone_traffic_totals"])
def test_malformed_lines_are_quarantined_exactly_once(job, odd_shop):
    sql = "SELECT file_name, reject_reason FROM (${parse_flow_log}) WHERE reject_reason IS NOT NULL"
    assert_same_rows(
        job.store.read(REJECTED_LINES).drop("line").collect(),
        run_sql(sql, odd_shop).rows,
    )


@pytest.mark.parametrize("query", ["stream_ad_archive"])
def test_archive_quarantines_raw_values(job, odd_shop):
    sql = "WITH ${shared/ad_clicks} SELECT value FROM ad_records WHERE reject_reason IS NOT NULL"
    assert_same_rows(
        job.records().where("folder = 'rejected'").select("value").collect(),
        run_sql(sql, odd_shop).rows,
    )


@pytest.mark.parametrize("query", ["stream_all_ad_reports"])
def test_combined_reports_match_standalone_reports(job, odd_shop):
    assert_matches_sql(
        Result.of(job.blacklist.result()), "stream_blacklist_stored_counters", odd_shop
    )
    assert_matches_sql(
        Result.of(job.city_counts.result()), "stream_area_city_ad_increments", odd_shop
    )
    assert_matches_sql(
        Result.of(job.store.read(TOP_ADS_JSON)), "stream_area_ad_top3", odd_shop
    )
    assert_matches_sql(Result.of(job.trend.result()), "stream_click_trend", odd_shop)
    assert {row.report for row in job.result().collect()} == {
        "blacklist",
        "city_counts",
        "top3",
        "trend",
    }


@pytest.mark.parametrize("query", ["stream_area_city_ad_increments"])
def test_increments_preserve_unrelated_counters(job, odd_shop):
    unrelated_filter = "hash_key <> 'date:area:city:ads'"
    expected = run_sql(
        f"SELECT * FROM counter_store WHERE {unrelated_filter}", odd_shop
    )
    assert_same_rows(
        job.store.read(COUNTERS).where(unrelated_filter).collect(), expected.rows
    )


@pytest.mark.parametrize("query", ["stream_ad_click_dedup"])
def test_stored_clicks_match_billing_counts(job):
    billing_counts = Result.of(job.result()).frame
    unique_clicks = job.store.read(UNIQUE_CLICKS).collect()
    assert (
        len(unique_clicks)
        == len(set(unique_clicks))
        == billing_counts.unique_clicks.sum()
    )
    assert job.store.read(LATE_CLICKS).count() == billing_counts.late_clicks.sum() > 0


@pytest.mark.parametrize("query", ["stream_click_trend_event_time"])
def test_every_click_is_late_or_in_six_windows(job, odd_shop):
    [(click_count,)] = run_sql(
        "WITH ${shared/ad_clicks} SELECT count(*) FROM ad_clicks", odd_shop
    ).rows
    late_count = Result.of(job.late_clicks()).frame.late_clicks.sum()
    assert Result.of(job.result()).frame.clicks.sum() == 6 * (click_count - late_count)


@pytest.mark.parametrize("query", ["stream_approx_ad_reach"])
def test_reach_matches_single_batch_result(job, query, spark, odd_shop):
    assert_same_rows(job.result().collect(), QUERIES[query](spark, odd_shop).collect())


@pytest.mark.parametrize("query", ["stream_small_file_packing"])
def test_packs_respect_size_limit_and_match_index(job):
    packed_files = job.result().drop("sha256").collect()
    assert_same_rows(job.index().collect(), packed_files)
    multi_file_packs = [
        pack
        for pack, count in Counter(file.pack_name for file in packed_files).items()
        if count > 1
    ]
    assert multi_file_packs
    for pack in multi_file_packs:
        assert (
            sum(file.byte_length for file in packed_files if file.pack_name == pack)
            <= PACK_BYTES
        )


# These jobs depend on state near each batch's time range. Arrival-ordered batches exercise this; random ones do not.
PRUNING_JOBS = [
    "stream_ad_click_sessions",
    "stream_ad_click_dedup",
    "stream_admitted_ad_counts",
    "stream_blacklist_stored_counters",
    "stream_area_ad_top3",
    "stream_click_trend",
]


@pytest.fixture(scope="module")
def ordered_replays(request, spark, odd_shop, tmp_path_factory):
    def run(query):
        make_job, _, state_tables = JOBS[query]
        job = make_job(
            Store(spark, str(base_dir / query)),
            *[read_table(spark, odd_shop, table) for table in state_tables],
        )
        return Result.of(
            job.catch_up(
                watch_folder(spark, str(base_dir / FEED), FEED, files_per_batch=1)
            )
        )

    base_dir = tmp_path_factory.mktemp("ordered")
    records = sorted(odd_tables()[FEED], key=lambda record: record["arrived_at"])
    for start in range(0, len(records), 160):
        file = base_dir / FEED / f"{start}.parquet"
        write_table(file, FEED, records[start : start + 160])
        # Spark's file source processes files in modification-time order.
        os.utime(file, (1 + start, 1 + start))
    with started(run, get_selected_params(request, "pruning_query")) as futures:
        yield futures


@pytest.mark.parametrize("pruning_query", PRUNING_JOBS)
def test_arrival_ordered_batches_match_reference(
    ordered_replays, pruning_query, odd_shop
):
    assert_matches_sql(
        ordered_replays[(pruning_query,)].result(), pruning_query, odd_shop
    )


class ScanCountingStore(Store):
    """Store that records how many rows each lookup scans after file pruning."""

    def __init__(self, spark, path):
        super().__init__(spark, path)
        self.scans = []

    def read(self, table, matching=None, skipping=None):
        has_period = matching is not None and table.period in matching.columns
        self.scans.append(
            super()
            .read(
                table, matching.select(table.period) if has_period else None, skipping
            )
            .count()
        )
        return super().read(table, matching, skipping)


STATEFUL_JOBS = [
    "stream_all_ad_reports",
    "stream_blacklist",
    "stream_blacklist_stored_counters",
    "stream_admitted_ad_counts",
    "stream_ad_click_dedup",
    "stream_ad_click_sessions",
    "stream_ad_order_join",
    "stream_page_dwell",
]


@pytest.fixture(scope="module")
def rows_scanned(request, spark, empty_shop, tmp_path_factory):
    def make_events(table, seconds):
        """Generate two events per second: one from a recurring bot and one from a new user."""
        events = [(second, user) for second in seconds for user in (-1, second)]
        if table == FEED:
            return [
                make_ad_record(2 * second + (user < 0), 1000 * second, str(user))
                for second, user in events
            ]
        times = {
            second: f"2024-01-22 08:{second // 60:02}:{second % 60:02}"
            for second in seconds
        }
        return [
            make_visit(str(user), times[second], user_id=user, order_category_ids="1")
            for second, user in events
        ]

    def run(query, history_secs):
        make_job, stream_tables, state_tables = JOBS[query]
        work_dir = base_dir / f"{query}-{history_secs}"
        for batch_id, seconds in enumerate(
            [range(1000 - history_secs, 1000), range(1000, 1010)]
        ):
            for table in stream_tables:
                write_table(
                    work_dir / table / f"{batch_id}.parquet",
                    table,
                    make_events(table, seconds),
                )
            store = ScanCountingStore(spark, str(work_dir / "store"))
            job = make_job(
                store, *[read_table(spark, empty_shop, table) for table in state_tables]
            )
            job.result = lambda: None
            sources = [
                watch_folder(spark, str(work_dir / table), table)
                for table in stream_tables
            ]
            job.catch_up(
                AdOrderJoin.both_feeds(*sources) if len(sources) == 2 else sources[0]
            )
        return sum(store.scans)

    base_dir = tmp_path_factory.mktemp("growth")
    with started(
        run,
        [
            (*case, secs)
            for case in get_selected_params(request, "growing")
            for secs in (100, 1000)
        ],
    ) as futures:
        yield futures


@pytest.mark.parametrize("growing", STATEFUL_JOBS)
def test_rows_scanned_per_batch_do_not_grow_with_history(rows_scanned, growing):
    assert (
        rows_scanned[growing, 1000].result() == rows_scanned[growing, 100].result() < 20
    )


def test_running_blacklist_drops_later_clicks_on_any_ad(spark, empty_shop, tmp_path):
    def write_batch_and_wait(file_name, records):
        write_table(tmp_path / file_name, FEED, records)
        (tmp_path / file_name).rename(tmp_path / "feed" / file_name)
        # Wait twice: the first call may return after a directory listing that started before the file arrived.
        streaming_query.processAllAvailable()
        streaming_query.processAllAvailable()

    (tmp_path / "feed").mkdir()
    job = Blacklist(
        Store(spark, str(tmp_path / "store")),
        read_table(spark, empty_shop, "stored_blacklist"),
        limit=2,
    )
    streaming_query = job.start(
        watch_folder(spark, str(tmp_path / "feed"), FEED), interval="100 milliseconds"
    )
    try:
        write_batch_and_wait(
            "0.parquet", [make_ad_record(i, i, user) for i, user in enumerate("aaabb")]
        )
        assert job.result().collect() == [("a", False)]
        write_batch_and_wait(
            "1.parquet",
            [
                make_ad_record(5, 5, "a", ad="2"),
                make_ad_record(6, 6, "a"),
                make_ad_record(7, 7, "b"),
            ],
        )
    finally:
        streaming_query.stop()
    assert sorted(job.result().collect()) == [("a", False), ("b", False)]
    assert sorted(job.store.read(USER_AD_CLICKS).drop("click_date").collect()) == [
        ("a", "1", 3),
        ("b", "1", 3),
    ]


def test_late_click_merges_two_stored_sessions(spark, tmp_path):
    def process_batch(file_name, records):
        write_table(tmp_path / "feed" / file_name, FEED, records)
        job = ClickSessionization(Store(spark, str(tmp_path / "store")))
        sessions_df = job.catch_up(watch_folder(spark, str(tmp_path / "feed"), FEED))
        return sorted(
            sessions_df.selectExpr("end_ms - start_ms", "clicks", "ads").collect()
        )

    assert process_batch(
        "0.parquet", [make_ad_record(0, 0), make_ad_record(1, 600_000, ad="2")]
    ) == [(0, 1, 1), (0, 1, 1)]
    assert process_batch("1.parquet", [make_ad_record(2, 300_000, lag_ms=900_000)]) == [
        (600_000, 3, 2)
    ]

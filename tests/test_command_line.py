"""End-to-end CLI tests against real directories, including reruns and failure handling.

All log lines and files in these tests are synthetic.
"""

from __future__ import annotations

import json
import os
import shutil
import time
from pathlib import Path

import pytest

from shoptrail.cli import batch, build_parser, live, lookups, main
from shoptrail.jobs import ad_reports, visit_reports
from shoptrail.plans import pages
from shoptrail.queries.live import stream_category_top10
from shoptrail.sinks.databases import create_database, replace_catalog_table
from shoptrail.sinks.packs import read_pack
from shoptrail.sinks.store import Store
from shoptrail.sources.tables import read_visits
from shoptrail.streaming.files import FilePackingJob
from tests.shops import make_ad_record, odd_tables, make_visit, write_shop, write_table
from tests.support import Result, assert_matches_sql, assert_same_rows, run_sql

DAY_MS = 86_400_000

SMALL_FILES = {
    "a/note.txt": b"to be\r\nor  not \n",
    "a/same.txt": b"to be\r\nor  not \n",
    "a/empty.txt": b"",
    "a/broken.txt": b"\xff",
    "b c/x+y%20é.bin": bytes(range(256)),
    "b c/empty+%41é": b"",
    "day=1/z": b"z",
    "_shop/b": b"in a folder that only looks hidden",
    ".s/deep/er/c.gz": b"not to be unzipped",
    "a/d._COPYING_": b"",
}
HIDDEN_FILES = {"a/_draft": b"x", "a/.lock": b"", "a/_k=v": b""}


@pytest.fixture
def run(spark, capsys):
    def run_command(job: str, status: int = 0, **options) -> list[list[str]]:
        """Run a job, check its exit status and return the printed rows without their header."""
        argv = [job]
        for option, value in options.items():
            argv += [
                f"--{option.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        assert main(argv, spark) == status
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()[1:]]

    return run_command


def make_files(base_dir: Path, files: dict[str, bytes]) -> Path:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return base_dir


def backdate(*files: Path) -> None:
    for file in files:
        os.utime(file, (time.time() - 365 * 86_400,) * 2)


def read_text_output(output_dir: Path) -> str:
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


def test_every_command_has_help_text():
    commands = [*batch.commands, *live.commands, *lookups.commands]
    assert all(command.summary for command in commands)
    assert all(command.name in build_parser().format_help() for command in commands)


def test_report_runs_are_retained_and_retries_are_idempotent(
    run, spark, odd_shop, tmp_path
):
    url = "jdbc:derby:memory:reports;create=true"
    for task_id in ("first", "second", "second"):
        assert (
            len(
                run(
                    "category-top10",
                    data=odd_shop,
                    store=tmp_path,
                    task_id=task_id,
                    jdbc=f"url={url}",
                )
            )
            == 10
        )
    stored = run("stored-table", store=tmp_path, table="category_top10")
    assert sorted(row[0] for row in stored) == ["first"] * 10 + ["second"] * 10
    assert sorted(
        [*map(str, row)] for row in spark.read.jdbc(url, "category_top10").collect()
    ) == sorted(stored)
    assert run("category-top10", data=odd_shop, store=tmp_path)[0][0] not in (
        "",
        "first",
        "second",
    )


def test_session_report_jdbc_write_is_idempotent(run, spark, odd_shop, tmp_path):
    url = "jdbc:derby:memory:sessions;create=true"
    for _ in range(2):
        run(
            "top-sessions",
            data=odd_shop,
            store=tmp_path,
            task_id="t",
            jdbc=f"url={url}",
        )
    stored = Result.of(spark.read.jdbc(url, "category_top10_session_count"))
    assert_matches_sql(stored, "hot_category_top_sessions", odd_shop)


def test_date_filter_applies_before_rows_are_paired(run, tmp_path, caplog):
    rows = [
        make_visit(time=f"2024-01-0{page} 00:00:00", page=page, click_category_id=page)
        for page in (1, 2, 3, 4)
    ]
    data_dir = write_shop(
        tmp_path,
        {"user_visit_action": [*rows, make_visit(None, "2024-01-02 12:00:00", 2)]},
    )
    condition = json.dumps(
        {
            "startDate": "2024-01-02",
            "endDate": "2024-01-04",
            "targetPageFlow": "1,2,3,4",
        }
    )

    assert run("page-flow", data=data_dir, condition=condition) == [
        ["2-3", "1", "2", "0.5"]
    ]
    assert run("page-flow", data=data_dir) == []
    assert run("page-dwell", data=data_dir, condition=condition) == [
        ["2", "1", str(DAY_MS)]
    ]
    assert "1 visit rows lack a session" in caplog.text
    sessions = run(
        "top-sessions",
        data=data_dir,
        condition=condition,
        store=tmp_path / "store",
        task_id="t",
    )
    assert sorted(sessions) == [["t", "2", "s", "1"], ["t", "3", "s", "1"]]
    assert "3 visit rows, of which 2 are clicks in hot categories" in caplog.text


def test_schema_mismatch_fails_job(run, spark, odd_shop, tmp_path, caplog):
    visits_df = read_visits(spark, odd_shop)
    invalid_df = visits_df.withColumn("page_id", visits_df.page_id.cast("string")).drop(
        "city_id"
    )
    invalid_df.write.parquet(str(tmp_path / "user_visit_action.parquet"))
    run("page-dwell", status=1, data=tmp_path)
    assert (
        "page_id should be bigint but is string; city_id should be bigint but is missing"
        in caplog.text
    )


def test_visit_reports_are_committed_atomically(
    run, spark, odd_shop, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("planned failure")

    options = {
        "data": odd_shop,
        "store": tmp_path,
        "task_id": "t",
        "condition": '{"targetPageFlow": "1,2,3,4,5,6,7"}',
    }
    with monkeypatch.context() as patch:
        patch.setattr(pages, "flow_conversion", fail)
        run("visit-reports", status=1, **options)
    assert all(
        Store(spark, str(tmp_path)).is_empty(table)
        for table in visit_reports.REPORT_TABLES
    )

    for _ in range(2):
        run("visit-reports", **options)
    run(
        "visit-reports",
        status=1,
        **options | {"condition": '{"startDate": "2024-01-05"}'},
    )
    queries = [
        "category_top10",
        "hot_category_top_sessions",
        "page_flow_conversion",
        "page_avg_dwell",
    ]
    for table, query in zip(visit_reports.REPORT_TABLES, queries):
        assert_matches_sql(
            Result.of(Store(spark, str(tmp_path)).read(table)), query, odd_shop
        )


def test_task_rerun_with_empty_result_deletes_previous_rows(run, tmp_path, caplog):
    def run_tasks(name, **params_by_task):
        conditions = [
            {"task_id": task_id, "params_json": params}
            for task_id, params in params_by_task.items()
        ]
        tables = {
            "user_visit_action": [make_visit(click_category_id=3)],
            "report_conditions": conditions,
        }
        run(
            "category-tasks",
            data=write_shop(tmp_path / name, tables),
            store=tmp_path / "store",
        )

    run_tasks("before", kept="{}", changed="{}")
    run_tasks("after", changed='{"startDate": "2030"}', unreadable="{")
    stored = run("stored-table", store=tmp_path / "store", table="task_category_top10")
    assert stored == [["kept", "1", "3", "1", "0", "0"]]
    assert "skipping task 'unreadable'" in caplog.text


def test_load_tables_is_idempotent(run, spark, odd_shop):
    first, second = (
        sorted(run("load-tables", data=odd_shop, database="shop")) for _ in range(2)
    )
    assert first == second
    assert_same_rows(
        read_visits(spark, "catalog:shop").collect(),
        run_sql("FROM user_visit_action", odd_shop).rows,
    )
    assert_matches_sql(
        Result.of(stream_category_top10(spark, "catalog:shop")),
        "stream_category_top10",
        odd_shop,
    )


def test_replace_table_keeps_one_copy_and_preserves_rows_on_failure(spark, tmp_path):
    database_dir = tmp_path / "it's a shop"
    create_database(spark, "copies", str(database_dir))
    for row_count in (1, 2, 3):
        assert (
            replace_catalog_table(spark.range(row_count), "copies", "numbers").count()
            == row_count
        )
    assert len(list(database_dir.iterdir())) == 1
    with pytest.raises(Exception, match="planned failure"):
        replace_catalog_table(
            spark.range(5).where("raise_error('planned failure') IS NULL"),
            "copies",
            "numbers",
        )
    assert spark.table("copies.numbers").count() == 3
    assert replace_catalog_table(
        spark.range(1).toDF("other"), "copies", "numbers"
    ).first().asDict() == {"other": 0}


def test_wide_tables_are_overwritten_not_appended(run, spark, odd_shop, tmp_path):
    for _ in range(2):
        run("sales-items", data=odd_shop, output=tmp_path)
        run("user-profiles", data=odd_shop, database="customers")
    assert spark.read.parquet(str(tmp_path)).count() == len(
        run_sql("${sales_item_facts}", odd_shop).rows
    )
    assert_matches_sql(
        Result.of(spark.table("customers.user_activity_profiles")),
        "user_activity_profiles",
        odd_shop,
    )


def test_daily_partitions_are_overwritten_and_pruned_by_date(
    run, spark, odd_shop, tmp_path
):
    by_day_dir = tmp_path / "days"
    options = {"store": tmp_path / "store", "task_id": "t"}
    other_visit = make_visit(time="2025-01-01 00:00:00", click_category_id=3)
    other_day_dir = write_shop(tmp_path / "other", {"user_visit_action": [other_visit]})
    run("visits-by-day", data=other_day_dir, output=by_day_dir)
    assert run("visits-by-day", data=odd_shop, output=by_day_dir) == run(
        "visits-by-day", data=odd_shop, output=by_day_dir
    )
    rows = run(
        "category-top10",
        data=by_day_dir,
        by_day=True,
        condition='{"startDate": "2025", "endDate": "2026"}',
        **options,
    )
    assert rows == [["t", "3", "1", "0", "0"]]

    # This corrupt file fails the job unless its partition is pruned.
    (by_day_dir / "folder=2024-01-04/unreadable.parquet").write_bytes(b"not Parquet")
    condition = '{"startDate": "2024-01-05 09", "endDate": "2024-01-10"}'
    run(
        "extract-visits",
        data=by_day_dir,
        by_day=True,
        condition=condition,
        output=tmp_path / "found",
    )
    sql = "SELECT DISTINCT * FROM user_visit_action WHERE action_time BETWEEN '2024-01-05 09' AND '2024-01-10'"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "found")).collect(),
        run_sql(sql, odd_shop).rows,
    )


def test_merge_is_idempotent_per_load_id(run, tmp_path):
    data_dir = write_shop(
        tmp_path, {"user_visit_action": [make_visit(click_category_id=3)]}
    )
    for load_id in ("monday", "tuesday", "monday"):
        run(
            "merge-category-counts",
            data=data_dir,
            store=tmp_path / "store",
            load_id=load_id,
        )
    [stored] = run(
        "stored-table", store=tmp_path / "store", table="daily_category_counts"
    )
    assert stored[:3] == ["2024-01-05", "3", "2"]


def test_validation_quarantines_rows_with_their_rule_violations(run, spark, tmp_path):
    tables = {
        **odd_tables(),
        "user_visit_action": [make_visit(), make_visit("", "soon")],
    }
    run("validate-visits", data=write_shop(tmp_path, tables), output=tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        "verdict", "session_id", "broken_rules"
    )
    assert sorted(output_df.collect()) == [
        ("clean", "s", []),
        ("quarantined", "", ["no_session", "bad_time"]),
    ]


def test_accepted_clicks_are_published_as_single_five_field_records(
    run, spark, tmp_path
):
    feed = [
        make_ad_record(0, 0, "barred"),
        make_ad_record(1, 0, "two\nlines", ad="2 extra"),
    ]
    data_dir = write_shop(
        tmp_path, {"ad_click_feed": feed, "stored_blacklist": [{"userid": "barred"}]}
    )
    run("filter-clicks", data=data_dir, output=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        (feed[1]["value"].removesuffix(" extra"),)
    ]


def test_recomputing_top_ads_overwrites_only_dates_in_feed(run, spark, tmp_path):
    before = {"ad_click_feed": [make_ad_record(day, day * DAY_MS) for day in range(3)]}
    after = {
        "ad_click_feed": [
            make_ad_record(1, DAY_MS, ad="2"),
            make_ad_record(2, 2 * DAY_MS, "barred"),
        ],
        "stored_blacklist": [{"userid": "barred"}],
    }
    for name, tables in (("before", before), ("after", after)):
        run(
            "clean-top-ads",
            data=write_shop(tmp_path / name, tables),
            store=tmp_path / "store",
        )
    stored_df = (
        Store(spark, str(tmp_path / "store"))
        .read(ad_reports.CLEAN_TOP_ADS)
        .select("click_date", "adid")
    )
    assert sorted(stored_df.collect()) == [("2024-01-22", "1"), ("2024-01-23", "2")]


def test_phone_traffic_sorts_output_and_quarantines_malformed_lines(run, tmp_path):
    logs = {
        "one.log": b"1\t09\t10\t20\t200\ncut off\n",
        "more/two.log": b"2\t09\thost\t1\t2\t200\n3\t010\t-1\t0\t200",
    }
    run(
        "phone-traffic",
        input=make_files(tmp_path / "in", logs),
        output=tmp_path / "out",
    )
    assert read_text_output(tmp_path / "out") == "010\t-1\t0\t-1\n09\t11\t22\t33\n"
    assert json.loads(read_text_output(tmp_path / "out/_rejected"))["line"] == "cut off"


@pytest.mark.parametrize(("last", "status"), [(-1, 0), (0, 1)])
def test_phone_traffic_fails_only_if_final_sum_overflows_int64(
    run, tmp_path, last, status
):
    lines = "".join(f"t\t1\t{upload}\t0\t200\n" for upload in (2**63 - 1, 1, last))
    run(
        "phone-traffic",
        status,
        input=make_files(tmp_path / "in", {"log": lines.encode()}),
        output=tmp_path / "out",
    )


def test_words_are_written_in_byte_order(run, tmp_path):
    input_dir = make_files(
        tmp_path / "in",
        {"one": "b  a \n\n".encode(), "two": "\U0001d518 ￿ B b".encode()},
    )
    run("word-count", input=input_dir, output=tmp_path / "out")
    assert (
        read_text_output(tmp_path / "out")
        == "\t2\nB\t1\na\t1\nb\t2\n￿\t1\n\U0001d518\t1\n"
    )


@pytest.mark.parametrize("job", ["phone-traffic", "word-count", "pack-files"])
def test_existing_output_directory_is_not_overwritten(run, tmp_path, job):
    make_files(tmp_path, {"in/file": b"x", "out/precious": b"keep"})
    run(job, status=1, input=tmp_path / "in", output=tmp_path / "out")
    assert [file.read_bytes() for file in (tmp_path / "out").iterdir()] == [b"keep"]


def test_packed_files_round_trip_losslessly(run, spark, tmp_path, caplog):
    input_dir = make_files(tmp_path / "in put", SMALL_FILES | HIDDEN_FILES)
    pack_dir = tmp_path / "pack"
    run("pack-files", input=input_dir, output=pack_dir)
    assert read_pack(spark, str(pack_dir)).collect() == sorted(SMALL_FILES.items())
    header = next(pack_dir.glob("part-*")).read_bytes()[:80]
    assert (
        header.startswith(b"SEQ")
        and b"io.Text" in header
        and b"io.BytesWritable" in header
    )

    run("file-word-count", input=input_dir, output=tmp_path / "from_files")
    run("file-word-count", input=pack_dir, packed=True, output=tmp_path / "from_pack")
    for output in ("from_files", "from_pack"):
        counts = spark.read.parquet(str(tmp_path / output)).collect()
        assert sorted(counts) == [
            (word, 2, 2) for word in ("", "be", "not", "or", "to")
        ]
        assert json.loads(read_text_output(tmp_path / output / "_rejected")) == {
            "path": "a/broken.txt"
        }
    assert "skipped 1 text files" in caplog.text


def test_new_files_are_packed_exactly_once_regardless_of_mtime(run, spark, tmp_path):
    expected_files = {}
    for files in (SMALL_FILES, {"later/empty": b""}, {"later/full": b"more"}):
        expected_files |= files
        input_dir = make_files(tmp_path / "in", files | HIDDEN_FILES)
        backdate(*input_dir.glob("later/*"))
        run(
            "live-file-packing",
            input=input_dir,
            store=tmp_path / "store",
            catch_up=True,
        )
        packed_df = (
            FilePackingJob(Store(spark, str(tmp_path / "store")))
            .files()
            .select("path", "content")
        )
        assert sorted(packed_df.collect()) == sorted(expected_files.items())


def test_file_discovered_during_batch_replay_is_packed(run, spark, tmp_path):
    options = {"input": tmp_path / "in", "store": tmp_path / "store", "catch_up": True}
    make_files(tmp_path / "in", {"first": b"1"})
    run("live-file-packing", **options)
    # Simulate a crash between the store commit and Spark's checkpoint commit.
    for commit in (tmp_path / "store/progress/file_packing/commits").iterdir():
        commit.unlink()
    make_files(tmp_path / "in", {"second": b"2"})
    for _ in range(2):
        run("live-file-packing", **options)
    packed_df = (
        FilePackingJob(Store(spark, str(tmp_path / "store")))
        .files()
        .select("path", "content")
    )
    assert sorted(packed_df.collect()) == [("first", b"1"), ("second", b"2")]


def test_backfilled_feed_file_is_counted_and_relayed_exactly_once(run, spark, tmp_path):
    records = [make_ad_record(offset, 0) for offset in range(4)]
    records[2]["value"], records[3]["value"] = None, "a\nb"
    feed_options = {"feed": tmp_path / "feed", "catch_up": True, "batch_limit": 1}
    for new_offsets in ([0], [1, 2, 3], []):
        for offset in new_offsets:
            write_table(
                tmp_path / f"feed/{offset}.parquet", "ad_click_feed", [records[offset]]
            )
        backdate(*tmp_path.glob("feed/[123].parquet"))
        run("live-city-counts", store=tmp_path / "counts", **feed_options)
        run(
            "live-relay",
            store=tmp_path / "relay",
            output=tmp_path / "out",
            **feed_options,
        )
    assert [
        row[-1]
        for row in run(
            "stored-table", store=tmp_path / "counts", table="area_city_ad_totals"
        )
    ] == ["2"]
    relayed = (
        spark.read.parquet(str(tmp_path / "out")).orderBy("record_offset").collect()
    )
    assert [row.value for row in relayed] == [record["value"] for record in records]


def test_checkpoint_loss_after_first_batch_fails_job(run, tmp_path, caplog):
    write_table(tmp_path / "feed/0.parquet", "ad_click_feed", [make_ad_record(0, 0)])
    run(
        "live-city-counts",
        feed=tmp_path / "feed",
        store=tmp_path / "store",
        catch_up=True,
    )
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    write_table(tmp_path / "feed/1.parquet", "ad_click_feed", [make_ad_record(1, 0)])
    run(
        "live-city-counts",
        status=1,
        feed=tmp_path / "feed",
        store=tmp_path / "restored",
        catch_up=True,
    )
    assert "already holds area_city_ad_counts from query" in caplog.text


def test_new_logs_are_counted_exactly_once_regardless_of_mtime(run, tmp_path):
    for name in ("one.log", "two.log"):
        input_dir = make_files(tmp_path / "in", {name: b"t\t09\t1\t2\t200\n"})
        backdate(*input_dir.glob("two.log"))
        run(
            "live-phone-traffic",
            input=input_dir,
            store=tmp_path / "store",
            catch_up=True,
        )
    assert run("stored-table", store=tmp_path / "store", table="phone_totals") == [
        ["09", "2", "2", "4", "6"]
    ]


def test_streaming_click_trend_prints_all_updated_windows_newest_first(run, tmp_path):
    write_table(
        tmp_path / "feed/0.parquet",
        "ad_click_feed",
        [make_ad_record(0, 0, lag_ms=10_000), make_ad_record(1, 10_000)],
    )
    printed = run(
        "live-click-trend",
        feed=tmp_path / "feed",
        store=tmp_path / "store",
        catch_up=True,
    )
    assert printed == [
        [f"2024-01-22 08:{window_end}", f"2024-01-22 08:{bucket}", "1", recency]
        for window_end in ("01:10", "01:00", "00:50", "00:40", "00:30", "00:20")
        for bucket, recency in (("00:10", "1"), ("00:00", "2"))
    ]


@pytest.mark.parametrize(
    "command", list(live.commands), ids=lambda command: command.name
)
def test_streaming_job_starts_with_empty_input(run, empty_shop, tmp_path, command):
    (tmp_path / "in").mkdir()
    all_options = {"data": empty_shop, "output": tmp_path / "out"}
    all_options |= dict.fromkeys(("feed", "visits", "input"), tmp_path / "in")
    options = {
        name: value for name, value in all_options.items() if name in command.options
    }
    assert run(command.name, store=tmp_path / "store", catch_up=True, **options) == []


def test_named_query_is_printed_or_saved(run, spark, odd_shop, tmp_path):
    assert any(name == "word_count" for name, _ in run("queries"))
    assert len(run("query", name="blacklist_limit_sweep", data=odd_shop)) == 6
    run("query", name="blacklist_limit_sweep", data=odd_shop, save=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6

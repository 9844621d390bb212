from __future__ import annotations

import shutil
from collections import Counter
from random import Random

import pytest

from shoptrail.sinks import store as store_module
from shoptrail.sinks.store import Store, Table

SCHEMA = "day int, name string, amount bigint"
LOG = Table("log", SCHEMA)
LATEST = Table("latest", SCHEMA, keys=("day", "name"), period="day")
SUMS = Table(
    "sums",
    SCHEMA,
    keys=("day", "name"),
    combine={"amount": "sum"},
    vanishes_at_zero="amount",
    period="day",
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def frame(store, *rows):
    return store.spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS given(day, name, amount)"
    )


def commit_rows(store, table, *rows, **batch):
    return store.apply(lambda: store.write(table, frame(store, *rows)), **batch)


def content(store, table, **read_options):
    return sorted(map(tuple, store.read(table, **read_options).collect()))


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (LOG, [(1, "a", 1), (1, "a", 5), (1, "b", 2)]),
        (LATEST, [(1, "a", 5), (1, "b", 2)]),
        (SUMS, [(1, "a", 6), (1, "b", 2)]),
    ],
)
def test_second_write_appends_upserts_or_sums(store, table, expected):
    assert content(store, table) == []
    commit_rows(store, table, (1, "a", 1), (1, "b", 2))
    commit_rows(store, table, (1, "a", 5))
    reopened = Store(store.spark, store.root.uri)
    assert content(reopened, reopened.table(table.name)) == expected


def test_unaggregated_rows_are_aggregated_on_read(store):
    store.apply(
        lambda: store.write(SUMS, frame(store, (1, "a", 1), (1, "a", 2)), fold=False)
    )
    assert content(store, SUMS) == [(1, "a", 3)]


def test_replayed_batch_is_skipped(store):
    assert commit_rows(store, SUMS, (1, "a", 1), writer="job", batch=0)
    reopened = Store(store.spark, store.root.uri)
    assert not commit_rows(reopened, SUMS, (1, "a", 1), writer="job", batch=0)
    assert commit_rows(reopened, SUMS, (1, "a", 1), writer="other job", batch=0)
    assert content(reopened, SUMS) == [(1, "a", 2)]


def test_batch_id_reset_is_rejected_not_skipped_as_replay(store):
    commit_rows(store, SUMS, (1, "a", 1), writer="job", batch=5)
    with pytest.raises(RuntimeError, match="already holds batch 5"):
        commit_rows(store, SUMS, (1, "a", 1), writer="job", batch=0)


def test_failed_transaction_rolls_back_all_tables(store):
    def write_then_fail():
        store.write(LOG, frame(store, (1, "a", 1)))
        store.write(SUMS, frame(store, (1, "a", 1)))
        raise OSError("planned failure")

    commit_rows(store, SUMS, (1, "a", 7))
    with pytest.raises(OSError):
        store.apply(write_then_fail, writer="job")
    for store_instance in (store, Store(store.spark, store.root.uri)):
        assert (content(store_instance, LOG), content(store_instance, SUMS)) == (
            [],
            [(1, "a", 7)],
        )
    assert commit_rows(store, LOG, (1, "a", 1), writer="job")


def test_concurrent_writer_is_rejected(store):
    concurrent_store = Store(store.spark, store.root.uri)
    commit_rows(store, SUMS, (1, "a", 1))
    with pytest.raises(FileExistsError):
        commit_rows(concurrent_store, SUMS, (1, "a", 10))
    assert content(Store(store.spark, store.root.uri), SUMS) == [(1, "a", 1)]


def test_write_outside_transaction_is_rejected(store):
    with pytest.raises(RuntimeError):
        store.write(LOG, frame(store, (1, "a", 1)))


@pytest.mark.parametrize("max_periods", [1, 10])
def test_lookup_returns_only_matching_rows(store, monkeypatch, max_periods):
    monkeypatch.setattr(store_module, "MAX_PERIODS", max_periods)
    commit_rows(store, SUMS, (1, "a", 1), (1, "b", 2), (2, "a", 3), (3, "a", 4))
    lookup_df = frame(store, (1, "a", 0), (2, "b", 0))
    assert content(store, SUMS, matching=lookup_df.select("day", "name")) == [
        (1, "a", 1)
    ]
    assert content(store, SUMS, matching=lookup_df.select("day")) == [
        (1, "a", 1),
        (1, "b", 2),
        (2, "a", 3),
    ]


def test_lookup_pushes_down_period_filter(store, capsys):
    commit_rows(store, SUMS, (1, "a", 1), (2, "a", 2))
    store.read(SUMS, matching=frame(store, (2, "a", 0)).drop("amount")).explain(
        "formatted"
    )
    assert "EqualTo(day,2)" in capsys.readouterr().out


def test_compaction_preserves_rows_and_removes_stale_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store = Store(spark, str(tmp_path), commits_kept=1)
    rng = Random(5)
    latest, sums = {}, Counter()
    for _ in range(11):
        key, deleted_key = rng.sample(
            [(day, name) for day in (1, 2) for name in "ab"], 2
        )
        amount = rng.choice([1, -1])
        updates_df, deletes_df = frame(store, (*key, amount)), frame(
            store, (*deleted_key, 0)
        )
        store.apply(
            lambda: (
                store.write(LATEST, updates_df, clear=deletes_df),
                store.write(SUMS, updates_df),
            )
        )
        latest = {
            **{
                row_key: value
                for row_key, value in latest.items()
                if row_key != deleted_key
            },
            key: amount,
        }
        sums[key] += amount

    assert content(store, LATEST) == sorted(
        (*key, amount) for key, amount in latest.items()
    )
    assert content(store, SUMS) == sorted(
        (*key, amount) for key, amount in sums.items() if amount
    )
    assert len(list((tmp_path / "sums").iterdir())) <= 6
    assert len(list((tmp_path / "commits").glob("*.json"))) == 2


def test_excluding_stale_paths_preserves_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    for _ in range(5):
        commit_rows(Store(spark, str(tmp_path / "store")), SUMS, (1, "a", 1))
    stale_names = [
        path.rpartition("/")[2]
        for path in Store(spark, str(tmp_path / "store")).stale_paths()
    ]
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "lean",
        ignore=shutil.ignore_patterns(*stale_names),
    )
    assert [
        len(list((tmp_path / "lean").glob(pattern)))
        for pattern in ("sums/*", "commits/*.json")
    ] == [2, 1]
    assert content(Store(spark, str(tmp_path / "lean")), SUMS) == [(1, "a", 5)]


def test_first_batch_from_different_origin_is_rejected_not_skipped_as_replay(store):
    commit_rows(store, SUMS, (1, "a", 1), writer="job", origin="query 1")
    with pytest.raises(RuntimeError, match="from query 1, and not from query 2"):
        commit_rows(store, SUMS, (1, "a", 1), writer="job", origin="query 2")

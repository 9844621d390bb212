"""Streaming sessionization of ad clicks per user."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import HOUR_MS, MINUTE_MS
from shoptrail.plans.ad_records import parse_valid_clicks, is_late_arrival
from shoptrail.sinks.store import Table
from shoptrail.streaming.job import StatefulAdJob
from shoptrail.streaming.state import folded, shard, with_keyed_state

SESSION_GAP_MS = 5 * MINUTE_MS
USER_SHARDS = 4_096

CLICK_SESSIONS = Table(
    "click_runs",
    "userid string, start_ms bigint, end_ms bigint, clicks bigint, ads bigint",
    keys=("userid", "start_ms"),
    period="end_ms",
)

_SESSION_COLUMNS = {
    "userid": pa.string(),
    "start_ms": pa.int64(),
    "end_ms": pa.int64(),
    "clicks": pa.int64(),
}
_STATE_SCHEMA = pa.schema({**_SESSION_COLUMNS, "ads": pa.list_(pa.string())})
_OUTPUT_SCHEMA = pa.schema({**_SESSION_COLUMNS, "ads": pa.int64()})


class ClickSessionization(StatefulAdJob):
    """Sessionizes each user's clicks with a five-minute inactivity gap. Clicks over an hour late are dropped.

    Individual clicks are not stored. The state store holds each session's time span and distinct ads. Each batch
    emits the sessions it changed, plus a zero-click tombstone for each session merged into an earlier one.
    """

    name = "click_runs"

    def changes(self, source: DataFrame) -> DataFrame:
        # A user's clicks in one time slot always share a session, so they can be pre-aggregated into one span.
        spans = (
            parse_valid_clicks(source)
            .where(~is_late_arrival(HOUR_MS))
            .select(
                "userid",
                floor_div(col("ts_ms"), SESSION_GAP_MS).alias("slot"),
                "adid",
                col("ts_ms").alias("first"),
            )
            .withColumns({"last": col("first"), "clicks": lit(1).cast("bigint")})
        )
        sharded = spans.select("*", shard("userid", USER_SHARDS))
        return with_keyed_state(
            sharded,
            ["shard"],
            _merge_spans,
            _update_shard_state,
            CLICK_SESSIONS.columns,
        )

    def publish(self, changed: DataFrame) -> None:
        self.store.write(
            CLICK_SESSIONS,
            changed.where(col("clicks") > 0),
            clear=changed.where(col("clicks") == 0),
        )

    def result(self) -> DataFrame:
        return self.store.read(CLICK_SESSIONS)


def _merge_spans(spans: pa.Table) -> pa.Table:
    return folded(spans, {"first": "min", "last": "max", "clicks": "sum"})


def _update_shard_state(
    state: pa.Table | None, new_spans: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Update the sessions of users with new clicks, leaving the rest of the shard's state unchanged."""
    state = _STATE_SCHEMA.empty_table() if state is None else state
    has_new_clicks = pc.is_in(state["userid"], new_spans["userid"].unique())
    sessions_by_user = _group_by_user(state.filter(has_new_clicks))
    state_rows = []
    output_rows = []
    for userid, spans in _group_by_user(new_spans.drop_columns("shard")).items():
        sessions, changes = _extend_sessions((userid,), sessions_by_user[userid], spans)
        state_rows += [(userid, *session) for session in sessions]
        output_rows += changes
    unchanged_state = state.filter(pc.invert(has_new_clicks))
    return pa.concat_tables(
        [unchanged_state, _to_arrow_table(state_rows, _STATE_SCHEMA)]
    ), _to_arrow_table(output_rows, _OUTPUT_SCHEMA)


def _group_by_user(table: pa.Table) -> defaultdict[str, list[tuple]]:
    rows_by_user = defaultdict(list)
    for row in zip(*table.to_pydict().values()):
        rows_by_user[row[0]].append(row[1:])
    return rows_by_user


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


@dataclass
class _ClickSession:
    start: int
    end: int
    clicks: int = 0
    ads: set[str] = field(default_factory=set)


def _extend_sessions(
    user_key: tuple, prior_sessions: Sequence[tuple], new_spans: Iterable[tuple]
) -> tuple[list[tuple], list[tuple]]:
    spans = chain(
        prior_sessions,
        ((first, last, clicks, [adid]) for _, adid, first, last, clicks in new_spans),
    )
    sessions: list[_ClickSession] = []
    for start, end, clicks, ads in sorted(spans, key=lambda span: span[0]):
        if not sessions or start - sessions[-1].end > SESSION_GAP_MS:
            sessions.append(_ClickSession(start, end))
        sessions[-1].end = max(sessions[-1].end, end)
        sessions[-1].clicks += clicks
        sessions[-1].ads.update(ads)
    prior_counts = {start: clicks for start, _, clicks, _ in prior_sessions}
    changed = [
        session
        for session in sessions
        if session.clicks != prior_counts.get(session.start)
    ]
    upserts = [
        (*user_key, session.start, session.end, session.clicks, len(session.ads))
        for session in changed
    ]
    tombstones = [
        (*user_key, start, start, 0, 0)
        for start in prior_counts.keys() - {session.start for session in sessions}
    ]
    return [
        (session.start, session.end, session.clicks, sorted(session.ads))
        for session in sessions
    ], upserts + tombstones

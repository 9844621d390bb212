"""Test the generic operators against brute-force references, with thresholds low enough to cover every code path."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from shoptrail.operators import joins, overlap, patterns
from shoptrail.operators.buckets import with_bucket
from shoptrail.operators.graph import (
    connected_components,
    run_power_iteration,
    find_shortest_paths,
)
from shoptrail.operators.ordered import (
    SLICE_COLUMN,
    SlicedWindow,
    lead,
    row_number,
    lag,
    running_sum,
)
from shoptrail.operators.overlap import find_frequent_pairs, build_spanning_edges
from shoptrail.operators.temporal import (
    flag_followed_by_event,
    asof_join,
    build_event_spans,
    count_completed_steps,
    compute_rolling_counts,
)
from tests.support import assert_same_rows


def find_connected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def contains_subsequence(sequence, pattern) -> bool:
    remaining = iter(sequence)
    return all(item in remaining for item in pattern)


@pytest.mark.parametrize("bound_count", [0, 1, 2, 7, 8, 9])
def test_buckets_match_bisect_right(spark, bound_count):
    bounds = sorted(Random(bound_count).choices(range(10), k=bound_count))
    bucketed_df = with_bucket(
        spark.range(-1, 12), "bucket", nullif("id", lit(11)), bounds, "bigint"
    )
    assert_same_rows(
        bucketed_df.collect(),
        [
            *[(value, bisect_right(bounds, value)) for value in range(-1, 11)],
            (11, None),
        ],
    )


@pytest.mark.parametrize("key", ["name", None])
@pytest.mark.parametrize("distinct_ticks", [3, 10_000], ids=["copies", "spread"])
def test_sliced_windows_match_unsliced_windows_and_avoid_skew(
    strained, key, distinct_ticks
):
    rng = Random(1)
    names = ["hot"] * 500 + ['"hot" é'] * 400 + [f"cold{i % 60}" for i in range(300)]
    rows = [(name, rng.randrange(distinct_ticks)) for name in names]
    window = SlicedWindow.of(
        strained.createDataFrame(rows, "name string, tick bigint"), key, ["tick"]
    )
    result = window.measure(
        place=row_number(),
        before=lag("tick"),
        after=lead("tick"),
        total=running_sum(col("tick")),
    )

    expected = []
    for group in set(names) if key else [None]:
        ticks = sorted(tick for name, tick in rows if group in (name, None))
        expected += zip(
            ticks,
            range(1, len(ticks) + 1),
            [None, *ticks],
            [*ticks[1:], None],
            accumulate(ticks),
        )
    assert_same_rows(result.rows.drop("name").collect(), expected)
    assert (
        window.sliced.groupBy(window.key, SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(rows) / 8
    )


def test_lead_skips_slices_emptied_by_filter(strained):
    window = SlicedWindow.of(
        strained.range(1_000).withColumn("name", lit("hot")), "name", ["id"]
    )
    filtered = window.where(col("id") % 333 == 0).measure(after=lead("id"))
    assert_same_rows(
        filtered.rows.select("id", "after").collect(),
        [(0, 333), (333, 666), (666, 999), (999, None)],
    )


@pytest.fixture(scope="module")
def events():
    rng = Random(2)
    return [
        (rng.choice("aab"), rng.randrange(-150, 150), rng.randrange(5))
        for _ in range(160)
    ]


def test_asof_join_matches_latest_event_within_tolerance(spark, events):
    left_rows, right_rows = events[:100], events[100:]
    dfs = [
        spark.createDataFrame(rows, "name string, tick bigint, mark int")
        for rows in (left_rows, right_rows)
    ]
    expected = []
    for (name, tick), count in Counter(row[:2] for row in left_rows).items():
        candidates = [
            (-ts, value)
            for key, ts, value in right_rows
            if key == name and 0 <= tick - ts <= 6
        ]
        expected.append((name, tick, count, min(candidates)[1] if candidates else None))
    assert_same_rows(asof_join(*dfs, ["name"], 6).collect(), expected)


def test_flag_followed_by_event(spark, events):
    left_rows, right_rows = events[:100], events[100:]
    dfs = [
        spark.createDataFrame(rows, "name string, tick bigint, mark int")
        for rows in (left_rows, right_rows)
    ]
    flagged_df = flag_followed_by_event(
        dfs[0],
        build_event_spans(dfs[1], ["name"], col("tick"), 6),
        ["name"],
        col("tick"),
        6,
    )
    expected = [
        (
            *left,
            any(
                right[0] == left[0] and 0 <= right[1] - left[1] <= 6
                for right in right_rows
            ),
        )
        for left in left_rows
    ]
    assert_same_rows(flagged_df.collect(), expected)


def test_rolling_counts(spark, events):
    counts_df = compute_rolling_counts(
        spark.createDataFrame(events, "name string, tick bigint, mark int"),
        ["name"],
        "tick",
        4,
    )
    expected = [
        (
            name,
            tick,
            count,
            sum(key == name and 0 <= tick - ts < 4 for key, ts, _ in events),
        )
        for (name, tick), count in Counter(event[:2] for event in events).items()
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_counts_completed_funnel_steps_across_hours(spark):
    rng = Random(3)
    rows = [
        (rng.randrange(40), rng.randrange(-4, 8) * 1_200, rng.randint(1, 4))
        for _ in range(400)
    ]
    expected = dict.fromkeys((row[0] for row in rows), 0)
    for name, _, step in sorted(rows):
        expected[name] += step == expected[name] + 1
    completed_df = count_completed_steps(
        spark.createDataFrame(rows, "name int, second bigint, step int"), ["name"], 4
    )
    assert_same_rows(completed_df.collect(), expected.items())


def test_connected_components_on_chain_star_and_cycle(strained):
    chain = Random(4).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 450)],
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    components_df = connected_components(
        strained.createDataFrame([*edges, (700, 700)], "a bigint, b bigint")
    )
    assert_same_rows(
        components_df.collect(),
        [
            (node, min(nodes), len(nodes))
            for node, nodes in find_connected_components(edges).items()
        ],
    )


def test_shortest_paths_have_no_depth_limit(spark):
    edges = [
        *[(node, node + 1) for node in range(8)],
        (0, -1),
        (-1, 2),
        (5, 0),
        (99, 0),
    ]
    paths_df = find_shortest_paths(
        spark.createDataFrame(edges, "source bigint, target bigint"),
        spark.range(1).toDF("node"),
    )
    expected = [
        (0, 0, None),
        (-1, 1, 0),
        (1, 1, 0),
        (2, 2, -1),
        *[(node, node, node - 1) for node in range(3, 9)],
    ]
    assert_same_rows(paths_df.collect(), expected)


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_power_iteration_matches_matrix_power(
    strained, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    matrix = np.random.default_rng(1).random((4, 4))
    node_type = "struct<id: int>"
    rows = [
        ((source,), (target,), float(matrix[target, source]))
        for source, target in product(range(4), repeat=2)
    ]
    weights_df = strained.createDataFrame(
        rows, f"source {node_type}, target {node_type}, weight double"
    )
    initial_df = strained.createDataFrame(
        [((0,), 1.0)], f"node {node_type}, value double"
    )
    values_df = run_power_iteration(weights_df, initial_df, 6, 4).select(
        "node.id", "value"
    )
    assert_same_rows(
        values_df.collect(), enumerate(np.linalg.matrix_power(matrix, 6)[:, 0].tolist())
    )


def test_frequent_pair_counts_are_exact_for_large_baskets(spark):
    rng = Random(5)
    baskets = {
        tuple(sorted(rng.sample(range(45), rng.choice([1, 3, 4, 4, 4, 11]))))
        for _ in range(40)
    }
    weighted_baskets = [
        (list(items), rng.choice([1, 1, 1, 1, 2])) for items in sorted(baskets)
    ]
    pair_counts = Counter(
        pair
        for items, weight in weighted_baskets
        for pair in list(combinations(items, 2)) * weight
    )
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(weighted_baskets, "items array<int>, copies bigint"),
        narrow=4,
    )
    assert_same_rows(
        pairs_df.collect(),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )


@pytest.mark.parametrize(
    "meeting_cost", [0, 0.15, 2], ids=["all busy", "mixed", "all occasional"]
)
def test_spanning_edges_preserve_co_occurrence_components(
    spark, monkeypatch, meeting_cost
):
    monkeypatch.setattr(overlap, "MEETING_COST", meeting_cost)
    rng = Random(6)
    member_events = {
        member: set(rng.sample(range(30), rng.randint(1, 6))) for member in range(70)
    }
    rows = [
        (member, event) for member, events in member_events.items() for event in events
    ]
    expected_edges = [
        (a, b)
        for a, b in combinations(member_events, 2)
        if len(member_events[a] & member_events[b]) >= 3
    ]
    edges_df = build_spanning_edges(
        spark.createDataFrame(rows, "member int, event int"), 3
    )
    assert (
        find_connected_components(edges_df.collect())
        == find_connected_components(expected_edges)
        != {}
    )


def test_identical_event_sets_produce_linear_edge_count(spark):
    clique_df = spark.range(30_000).selectExpr("id div 3 AS member", "id % 3 AS event")
    assert build_spanning_edges(clique_df, 3).count() == 9_999

    # Add a different higher-degree member to each of the three events so the clique has no common anchor.
    high_degree_rows = [
        (-1 - event, other_event)
        for event in range(3)
        for other_event in (event, 3, 4, 5, 6)
    ]
    edges_df = build_spanning_edges(
        clique_df.union(spark.createDataFrame(high_degree_rows, clique_df.schema)), 3
    )
    assert edges_df.where("a >= 0").count() == 9_999


def test_low_degree_members_of_large_events_skip_pairwise_join(spark, monkeypatch):
    monkeypatch.delattr(overlap, "_links_of_busy_members")
    rng = Random(8)
    member_events = {member: set(rng.sample(range(400), 10)) for member in range(1000)}
    rows = [
        (member, event) for member, events in member_events.items() for event in events
    ]
    expected_edges = [
        (a, b)
        for a, b in combinations(member_events, 2)
        if len(member_events[a] & member_events[b]) >= 3
    ]
    edges_df = build_spanning_edges(
        spark.createDataFrame(rows, "member int, event int"), 3
    )
    assert (
        find_connected_components(edges_df.collect())
        == find_connected_components(expected_edges)
        != {}
    )


def test_frequent_subsequences(spark):
    rng = Random(7)
    sequences = [rng.choices(range(4), k=rng.randint(0, 7)) for _ in range(60)]
    candidates = [
        list(pattern)
        for length in (1, 2, 3)
        for pattern in product(range(4), repeat=length)
    ]
    supports = [
        (
            pattern,
            sum(contains_subsequence(sequence, pattern) for sequence in sequences),
        )
        for pattern in candidates
    ]
    frequent_df = patterns.mine_frequent_subsequences(
        spark.createDataFrame(zip(sequences), "items array<int>"), 7, 3
    )
    assert_same_rows(frequent_df.collect(), [row for row in supports if row[1] >= 7])


def test_condensing_preserves_all_short_subsequences(strained, monkeypatch):
    monkeypatch.setattr(patterns, "SLICES_PER_MERGE", 4)
    rng, full_sequences = Random(8), defaultdict(list)
    rows = [
        ("long" if tick % 9 else "short", tick, tick // 150 + rng.randrange(2))
        for tick in range(900)
    ]
    for name, _, item in rows:
        full_sequences[name].append(item)
    window = SlicedWindow.of(
        strained.createDataFrame(rows, "name string, tick int, item int"),
        "name",
        ["tick"],
    )
    condensed = dict(patterns.build_condensed_sequences(window, "item", 3).collect())

    assert len(condensed["long"]) < 100
    for name, pattern in product(full_sequences, product(range(7), repeat=3)):
        assert contains_subsequence(condensed[name], pattern) == contains_subsequence(
            full_sequences[name], pattern
        )

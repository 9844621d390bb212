"""Graph analysis of site navigation, with pages as nodes and visitor transitions as edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    least,
    lit,
    struct,
    when,
)

from shoptrail.functions.actions import is_order
from shoptrail.operators.graph import run_power_iteration, find_shortest_paths
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import lead
from shoptrail.plans.visits import (
    get_page_transitions,
    filter_page_views,
    build_session_paths,
)
from shoptrail.scratch import materialize, materialize_with_metric

# Node types: a page, a teleport pool whose score is distributed over all pages, and a constant node fixed at 1.
_PAGE, _POOL, _ONE = 0, 1, 2


def compute_pagerank(
    visits: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank weighted by transition counts.

    Each page sends a ``damping`` fraction of its score along its outgoing edges. The remainder, and the score of
    dangling pages, is distributed uniformly through a pool node that links to every page. Each iteration is
    therefore one join and one aggregation, with no need to collect a total between iterations.
    """
    transitions = materialize(
        get_page_transitions(visits).groupBy("page_id", "next_page_id").count()
    )
    outgoing_count = F.sum(when(col("next_page_id").isNotNull(), col("count"))).alias(
        "leaving"
    )
    pages, page_count = materialize_with_metric(
        transitions.groupBy("page_id").agg(outgoing_count), count("*")
    )

    edges = lookup_join(
        transitions.where(col("next_page_id").isNotNull()), pages, ["page_id"]
    ).select(
        _node_struct(_PAGE, "page_id").alias("source"),
        col("next_page_id").alias("page_id"),
        (damping * col("count") / col("leaving")).alias("weight"),
    )
    teleport_edges = pages.select(
        _node_struct(_POOL).alias("source"),
        "page_id",
        lit(1 / max(page_count, 1)).alias("weight"),
    )
    edges_to_pages = lookup_join(edges.unionByName(teleport_edges), pages, ["page_id"])
    # Score sent to a dangling page is redistributed in the next iteration, so credit it to the pool immediately.
    edges_to_pool = (
        edges_to_pages.where(col("leaving").isNull())
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weights = (
        edges_to_pages.select(
            "source", _node_struct(_PAGE, "page_id").alias("target"), "weight"
        )
        .union(
            edges_to_pool.select("source", _node_struct(_POOL), damping * col("weight"))
        )
        .union(
            _create_literal_df(
                visits, _weight(_ONE, _POOL, 1 - damping), _weight(_ONE, _ONE, 1.0)
            )
        )
    )
    # All score starts in the pool; one extra iteration produces the uniform initial distribution.
    scores = run_power_iteration(
        weights,
        _create_literal_df(
            visits, _initial_node_value(_POOL), _initial_node_value(_ONE)
        ),
        iterations + 1,
        page_count + 2,
    )
    return _select_page_values(scores, "score")


def compute_order_probability(visits: DataFrame, horizon: int = 20) -> DataFrame:
    """Compute the probability of an order within ``horizon`` actions from each page.

    Navigation is modeled as a Markov chain over the observed transitions.
    """
    steps = build_session_paths(
        filter_page_views(visits).withColumn("orders", is_order()), "orders"
    ).measure(next_page_id=lead("page_id"))
    outcome = when(col("orders"), _node_struct(_ONE)).when(
        col("next_page_id").isNotNull(), _node_struct(_PAGE, "next_page_id")
    )
    outcome_counts = materialize(
        steps.rows.groupBy("page_id", outcome.alias("source")).count()
    )
    visits_per_page = outcome_counts.groupBy("page_id").agg(
        F.sum("count").alias("visits")
    )
    pages, page_count = materialize_with_metric(visits_per_page, count("*"))
    weights = (
        lookup_join(outcome_counts.where(col("source").isNotNull()), pages, ["page_id"])
        .select(
            "source",
            _node_struct(_PAGE, "page_id").alias("target"),
            (col("count") / col("visits")).alias("weight"),
        )
        .union(_create_literal_df(visits, _weight(_ONE, _ONE, 1.0)))
    )
    page_probabilities = _select_page_values(
        run_power_iteration(
            weights,
            _create_literal_df(visits, _initial_node_value(_ONE)),
            horizon,
            page_count + 1,
        ),
        "probability",
    )
    probability = least(coalesce("probability", lit(0.0)), lit(1.0))
    return pages.join(page_probabilities, "page_id", "left").withColumn(
        "probability", probability
    )


def compute_hop_distances(visits: DataFrame, home_page_id: int = 1) -> DataFrame:
    """Compute each page's shortest-path distance from ``home_page_id`` and its predecessor on that path.

    Only transitions seen in at least two sessions count as edges.
    """
    transitions = materialize(
        get_page_transitions(visits)
        .groupBy(col("page_id").alias("source"), col("next_page_id").alias("target"))
        .agg(count_distinct("session_id").alias("sessions"))
    )
    pages = transitions.select(col("source").alias("node")).distinct()
    edges = transitions.where(
        (col("sessions") >= 2) & (col("source") != col("target"))
    ).drop("sessions")
    shortest_paths = find_shortest_paths(
        edges, pages.where(col("node") == home_page_id)
    )
    return pages.join(shortest_paths, "node", "left").toDF(
        "page_id", "hops", "via_page_id"
    )


def _node_struct(node_type: int, page_col: str | None = None) -> Column:
    return struct(
        lit(node_type).alias("kind"),
        (col(page_col) if page_col else lit(0).cast("bigint")).alias("page_id"),
    )


def _weight(source: int, target: int, weight: float) -> Column:
    return struct(
        _node_struct(source).alias("source"),
        _node_struct(target).alias("target"),
        lit(weight).alias("weight"),
    )


def _initial_node_value(node_type: int) -> Column:
    return struct(_node_struct(node_type).alias("node"), lit(1.0).alias("value"))


def _create_literal_df(reference_df: DataFrame, *rows: Column) -> DataFrame:
    return reference_df.sparkSession.range(0, 1, numPartitions=1).select(
        inline(array(*rows))
    )


def _select_page_values(node_values: DataFrame, output_col: str) -> DataFrame:
    return node_values.where(col("node.kind") == _PAGE).select(
        "node.page_id", col("value").alias(output_col)
    )

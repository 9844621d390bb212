"""Test physical plan properties that determine cost at scale but are not visible in small test results."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.queries import ads, learned, visits
from shoptrail.queries.catalog import QUERIES
from shoptrail.scratch import materialize
from shoptrail.sources.schemas import enforce_schema
from shoptrail.sources.topics import convert_to_feed_records
from tests.support import assert_same_rows


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_date_filters_are_pushed_down_to_scan(spark, odd_shop):
    plan = get_query_plan(visits.visit_date_range_scan(spark, odd_shop), "formatted")
    assert (
        "GreaterThanOrEqual(action_time,2024-01-05), LessThanOrEqual(action_time,2024-01-10)"
        in plan
    )


def test_category_counts_use_single_column_pruned_scan(spark, odd_shop):
    plan = get_query_plan(
        visits.category_conversion_rates(spark, odd_shop), "formatted"
    )
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "click_category_id:bigint,order_category_ids:string,pay_category_ids:string"
    ]


def test_splitting_skewed_session_adds_no_scan_or_shuffle(strained, odd_shop):
    plan = get_query_plan(visits.approx_dwell_quantiles(strained, odd_shop))
    assert plan.count("FileScan") == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(session_id#\d+, _slice#\d+", plan))
        == 1
    )


def test_rollup_expands_aggregates_without_user_ids(spark, odd_shop):
    plan = get_query_plan(ads.area_city_ad_rollup(spark, odd_shop))
    assert "Expand" in plan
    assert not re.search("Expand .*userid", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_shop):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(ads.area_ad_top3(spark, odd_shop))
    )


@pytest.mark.parametrize(
    "name",
    [
        "action_dwell_times",
        "ad_click_bursts",
        "ad_order_attribution",
        "phone_traffic_ranking",
        "click_trend",
    ],
)
def test_large_queries_avoid_single_partition_cross_joins_and_python_udfs(
    strained, odd_shop, name
):
    plan = get_query_plan(QUERIES[name](strained, odd_shop))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), F.max("value")
    )
    assert joined_df.collect()[0][0] == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_recommendations_do_not_broadcast_user_or_product_tables(
    spark, odd_shop, monkeypatch
):
    def capture_plan_and_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    plans = []
    for module in ("scratch", "models.recommendations"):
        monkeypatch.setattr(
            f"shoptrail.{module}.materialize", capture_plan_and_materialize
        )
    result_df = learned.product_recommendations(spark, odd_shop)
    assert result_df.collect()
    for plan in [*plans, get_query_plan(result_df)]:
        assert not re.search(
            r"BroadcastHashJoin \[[^\]]*(user_id|product_id|place)#", plan
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("name", ["action_dwell_times", "linked_user_accounts"])
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    strained, odd_shop, name
):
    result_df = QUERIES[name](strained, odd_shop)
    expected = result_df.collect()

    java_context = strained.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result_df.collect(), expected)


def test_kafka_messages_convert_to_feed_schema(spark):
    messages_df = spark.sql(
        "SELECT 2 AS partition, 7L AS offset, current_timestamp() AS timestamp, X'6120' AS value"
    )
    assert enforce_schema(convert_to_feed_records(messages_df), "ad_click_feed").drop(
        "arrived_at"
    ).collect() == [(2, 7, "a ")]

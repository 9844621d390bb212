"""Test Kafka connector options and message serialization without a broker, using dummy hosts and settings."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from shoptrail.cli import main
from shoptrail.streaming.relay import to_kafka_messages, from_kafka_messages

ADDRESS = "kafka://one.example:9092,two.example:9092/ads"
CONNECTION = {
    "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
    "kafka.security.protocol": "SSL",
}


@pytest.fixture
def options_of(spark, monkeypatch):
    def capture_options(reader_or_writer: type, *cli_args: object) -> dict[str, str]:
        def record_options_and_raise(_, **options):
            captured_options.update(options)
            raise ConnectionError("there is no broker in the tests")

        captured_options: dict[str, str] = {}
        monkeypatch.setattr(reader_or_writer, "options", record_options_and_raise)
        main([*map(str, cli_args), "--kafka", "kafka.security.protocol=SSL"], spark)
        return captured_options

    return capture_options


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ([], {"startingOffsets": "latest"}),
        (
            ["--start", "earliest", "--batch-limit", 500],
            {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"},
        ),
        (["--start", '{"ads": {"0": 23}}'], {"startingOffsets": '{"ads": {"0": 23}}'}),
    ],
)
def test_reader_receives_offset_batch_limit_and_security_options(
    options_of, tmp_path, arguments, expected
):
    options = options_of(
        DataStreamReader,
        "live-city-counts",
        "--feed",
        ADDRESS,
        "--store",
        tmp_path,
        *arguments,
    )
    assert options == {**CONNECTION, "subscribe": "ads", **expected}


def test_writer_receives_security_options(options_of, empty_shop):
    options = options_of(
        DataFrameWriter, "filter-clicks", "--data", empty_shop, "--output", ADDRESS
    )
    assert options == {**CONNECTION, "topic": "ads"}


def test_message_round_trip_preserves_partition_offset_and_value(spark):
    rows = [(1, 5, None), (1, 9, ""), (2**40, 0, " a\né ")]
    messages = to_kafka_messages(
        spark.createDataFrame(
            rows, "partition_id long, record_offset long, value string"
        )
    )
    assert (
        from_kafka_messages(
            messages.withColumn("value", messages.value.cast("binary"))
        ).collect()
        == rows
    )

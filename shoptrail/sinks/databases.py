"""Sinks for Spark catalog tables and JDBC databases."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist, at ``location`` or in the warehouse directory."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}`"
        + (f" LOCATION {_quote_sql_string(location)}" if location else "")
    )


def replace_catalog_table(rows: DataFrame, database: str, table: str) -> DataFrame:
    """Overwrite ``database.table`` with ``rows`` and return the table read from the catalog.

    Each load is written to its own managed table, ``<table>__load_<id>``. A single statement then points the
    target at that location, and previous loads are dropped so the catalog deletes their files. An interrupted
    run leaves either the old or the new table, and a rerun cleans up. If the schema differs or the table
    was not created by this function, it has to be recreated and is briefly unavailable.
    """
    spark = rows.sparkSession
    qualified_name = f"`{database}`.`{table}`"
    load_table = f"{table}__load_{uuid.uuid4().hex}"
    existing_tables = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN `{database}` LIKE '{table}*'").collect()
    ]
    previous_loads = [
        name
        for name in existing_tables
        if re.fullmatch(rf"{table}__load_[0-9a-f]{{32}}", name)
    ]
    rows.write.format("parquet").saveAsTable(f"`{database}`.`{load_table}`")
    location = _describe_table(spark, f"`{database}`.`{load_table}`")["location"]
    if (
        table in existing_tables
        and previous_loads
        and _can_set_location(rows, qualified_name)
    ):
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(location)}"
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(
            qualified_name, path=location, source="parquet", schema=rows.schema
        )
    for name in previous_loads:
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    return spark.table(qualified_name)


def append_task_rows(
    rows: DataFrame, table: str, task_id: str, options: Mapping[str, str]
) -> None:
    """Idempotently append a task's report to a JDBC table, skipping it if ``task_id`` is already present.

    The report is a top-N list of at most 100 rows. It is written from a single partition, so it commits in one
    transaction. ``options`` are Spark JDBC options and must include ``url``.
    """
    # By default Spark would create task_id as a CLOB, which some databases cannot compare.
    jdbc_options = {
        "createTableColumnTypes": "task_id VARCHAR(255)",
        **options,
        "dbtable": table,
    }
    # An empty write creates the table if it does not exist.
    rows.limit(0).write.format("jdbc").options(**jdbc_options).mode("append").save()
    existing_df = rows.sparkSession.read.format("jdbc").options(**jdbc_options).load()
    if existing_df.where(col("task_id") == task_id).isEmpty():
        rows.repartition(1).write.format("jdbc").options(**jdbc_options).mode(
            "append"
        ).save()


def _can_set_location(df: DataFrame, qualified_name: str) -> bool:
    metadata = _describe_table(df.sparkSession, qualified_name)
    is_external_parquet = (metadata["type"], metadata["provider"]) == (
        "EXTERNAL",
        "parquet",
    )
    return (
        is_external_parquet
        and df.sparkSession.table(qualified_name).dtypes == df.dtypes
    )


def _describe_table(spark: SparkSession, qualified_name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON").first()[0]
    )


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(re.sub(r"['\\]", r"\\\g<0>", text))

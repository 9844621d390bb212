"""Schema definitions and validation for the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

_TOPIC_RECORD_COLUMNS = {
    "partition_id": "bigint",
    "record_offset": "bigint",
    "arrived_at": "timestamp",
    "value": "string",
}

COLUMNS: dict[str, dict[str, str]] = {
    "user_visit_action": {
        "date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
    "user_info": {
        "user_id": "bigint",
        "username": "string",
        "name": "string",
        "age": "int",
        "professional": "string",
        "gender": "string",
    },
    "product_info": {
        "product_id": "bigint",
        "product_name": "string",
        "extend_info": "string",
    },
    "city_info": {"city_id": "bigint", "city_name": "string", "area": "string"},
    "report_conditions": {"task_id": "string", "params_json": "string"},
    "catalogue_clicks": {
        "session_id": "string",
        "action_time": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
    },
    "ad_click_feed": _TOPIC_RECORD_COLUMNS,
    "campaign_click_feed": _TOPIC_RECORD_COLUMNS,
    "stored_blacklist": {"userid": "string"},
    "counter_store": {"hash_key": "string", "hash_field": "string", "amount": "bigint"},
    "ad_fraud_labels": {"userid": "string", "is_fraud": "int"},
    "flow_log": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "text_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "small_files": {"path": "string", "content": "binary"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def build_ddl(table: str) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in COLUMNS[table].items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the table's schema and select only the declared columns, in schema order."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in COLUMNS[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*COLUMNS[table])

"""Helpers for running queries and comparing their results with reference SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from shoptrail.queries.catalog import load_reference_sql, expand_sql
from shoptrail.sources.schemas import COLUMNS

# Columns that vary between runs and are therefore omitted from the reference SQL.
RUN_SPECIFIC_COLUMNS = {"task_id", "pack_name"}

MAX_CONCURRENT_CASES = 6


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(df.columns, [tuple(row) for row in df.collect()])

    @property
    def frame(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=self.columns)


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample shops")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class ShopFolders(dict):
    """Map synthetic dataset names to their directories.

    Any other name resolves lazily to the sample dataset at ``scale``, so only tests that use the sample require it.
    """

    def __init__(self, scale: str, **synthetic_dirs: str):
        super().__init__(synthetic_dirs)
        self.scale = scale

    def __missing__(self, _: str) -> str:
        return data_folder(self.scale)


def get_selected_params(
    request: pytest.FixtureRequest, *param_names: str
) -> list[tuple]:
    """Return the distinct combinations of the named parameters across the requesting module's selected tests."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    cases = [
        test.callspec.params
        for test in tests
        if set(param_names) <= set(test.callspec.params)
    ]
    return list(
        dict.fromkeys(tuple(case[name] for name in param_names) for case in cases)
    )


@contextmanager
def started(
    run_case: Callable, cases: Iterable[tuple]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case(*case)`` to a thread pool for each case and yield the futures keyed by case.

    Cases run concurrently because a single Spark job on small data leaves most cores idle.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    try:
        yield {case: pool.submit(run_case, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str | Path) -> Result:
    """Run a SQL statement in an in-process DuckDB database with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        relation = connection.sql(expand_sql(sql))
        return Result(relation.columns, relation.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: Result, query_name: str, data_dir: str | Path) -> None:
    expected = run_sql(load_reference_sql(query_name), data_dir)
    column_indices = [
        i
        for i, name in enumerate(result.columns)
        if name in expected.columns or name not in RUN_SPECIFIC_COLUMNS
    ]
    assert [result.columns[i] for i in column_indices] == expected.columns
    assert_same_rows(
        [[row[i] for i in column_indices] for row in result.rows], expected.rows
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected

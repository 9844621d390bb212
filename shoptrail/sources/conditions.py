"""Report conditions: the date range and page flow that parameterize the visit reports."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NoReturn

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

log = logging.getLogger(__name__)


class ConditionError(ValueError):
    """Raised when a condition cannot be parsed as a JSON object."""


@dataclass(frozen=True)
class Condition:
    """Inclusive bounds on ``action_time`` and a comma-separated list of page ids.

    Bounds are compared as strings, so an end of ``2024-01-10`` excludes every timestamp on that day.
    Missing or blank bounds are ignored.
    """

    start: str | None = None
    end: str | None = None
    flow: str | None = None

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if not (getattr(self, bound) or "").strip(" "):
                object.__setattr__(self, bound, None)

    @classmethod
    def from_json(cls, text: str | None) -> Condition:
        """Parse ``{"startDate": ..., "endDate": ..., "targetPageFlow": ...}``, treating numbers as strings."""
        try:
            params = json.loads(
                text or "",
                parse_int=str,
                parse_float=str,
                parse_constant=_reject_json_constant,
            )
        except ValueError as error:
            raise ConditionError(f"not JSON: {error}") from error
        if not isinstance(params, dict):
            raise ConditionError("not a JSON object")
        return cls(
            *(
                _json_value_to_text(params.get(key))
                for key in ("startDate", "endDate", "targetPageFlow")
            )
        )

    @property
    def is_bounded(self) -> bool:
        return self.start is not None or self.end is not None

    @property
    def pages(self) -> list[int | None]:
        """The flow's page ids, with ``None`` for any token that is not a canonical decimal bigint."""
        return (
            [_parse_page_id(token) for token in self.flow.split(",")]
            if self.flow
            else []
        )

    @property
    def page_pairs(self) -> list[tuple[int, int]]:
        """The distinct pairs of consecutive pages in the flow."""
        return list(
            dict.fromkeys(pair for pair in pairwise(self.pages) if None not in pair)
        )

    def covers(self, time_col: Column) -> Column:
        in_range = lit(True)
        if self.start is not None:
            in_range &= time_col >= self.start
        if self.end is not None:
            in_range &= time_col <= self.end
        return in_range

    def restrict(self, visits: DataFrame) -> DataFrame:
        """Filter visits to those whose ``action_time`` is within the bounds."""
        return visits.where(self.covers(col("action_time")))


def read_tasks(
    conditions: DataFrame, page_size: int = 1_000
) -> Iterator[dict[str, Condition]]:
    """Yield stored conditions keyed by task id, ``page_size`` at a time. Malformed ones are logged and skipped."""
    page: dict[str, Condition] = {}
    for task_id, params_json in conditions.select(
        "task_id", "params_json"
    ).toLocalIterator():
        try:
            page[task_id] = Condition.from_json(params_json)
        except ConditionError as error:
            log.warning("skipping task %r: its condition is %s", task_id, error)
        if len(page) == page_size:
            yield page
            page = {}
    if page:
        yield page


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not a JSON value")


def _json_value_to_text(value: Any) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def _parse_page_id(token: str) -> int | None:
    if re.fullmatch(r"0|-?[1-9][0-9]{0,18}", token) and -(2**63) <= int(token) < 2**63:
        return int(token)
    return None

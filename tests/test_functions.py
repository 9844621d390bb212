"""The rules for reading single fields and conditions. The malformed inputs are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, explode

from shoptrail.functions.constants import array_literal
from shoptrail.functions.numbers import parse_long
from shoptrail.functions.text import (
    ascii_lower,
    is_hidden_file,
    is_malformed_id_list,
    split_fields,
    split_lines,
)
from shoptrail.functions.times import (
    format_date,
    epoch_second,
    is_valid_time,
    format_timestamp,
)
from shoptrail.plans.ad_records import reject_reason
from shoptrail.sources.conditions import Condition, ConditionError
from shoptrail.sources.topics import Topic


@pytest.fixture
def check(strained):
    def compare(function, expected: dict):
        values = strained.range(1).select(
            explode(array_literal(list(expected), "string")).alias("value")
        )
        assert (
            dict(values.select("value", function(col("value"))).collect()) == expected
        )

    return compare


def test_only_trailing_empty_fields_are_dropped(check):
    check(
        lambda text: split_fields(text, ","),
        {
            "a,b,,": ["a", "b"],
            "": [""],
            ",": [],
            ",1": ["", "1"],
            "1,, 1": ["1", "", " 1"],
            None: None,
        },
    )


def test_lines_end_at_any_line_ending(check):
    check(
        split_lines,
        {
            "": [],
            "\n": [""],
            "a\r\nb\rc\nd": ["a", "b", "c", "d"],
            "a\n\n": ["a", ""],
            "a\r\n": ["a"],
        },
    )


def test_id_lists_are_digits_joined_by_single_commas(check):
    malformed = dict.fromkeys(
        ["", ",", "1,", ",1", "1,,2", "1, 2", "-1", "１", "1\n"], True
    )
    check(is_malformed_id_list, {"1": False, "07,7": False, None: False, **malformed})


def test_only_ascii_letters_are_lowered(check):
    check(ascii_lower, {"TeA": "tea", "ÉİK": "Éİk"})


def test_only_the_name_hides_a_file(check):
    check(is_hidden_file, {"a/_b": True, ".b": True, "_a/b": False, "a/b_.": False})


def test_numbers_are_strict_and_fit_64_bits(check):
    refused = dict.fromkeys(
        ["", " 1", "1 ", "1\n", "1.0", "1e3", "+", "１", str(2**63)]
    )
    check(
        parse_long,
        {"+07": 7, str(-(2**63)): -(2**63), str(2**63 - 1): 2**63 - 1, **refused},
    )


def test_times_are_real_and_written_exactly(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-13-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        None,
    ]
    invalid += [
        "2024-01-01",
        "2024-01-01T00:00:00",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
    ]
    check(is_valid_time, {"2024-02-29 23:59:59": True, **dict.fromkeys(invalid, False)})


def test_times_are_utc_in_any_session(check):
    # The session's own zone skips the last of these when its summer time starts.
    seconds = {
        "1970-01-01 00:00:00": 0,
        "1969-12-31 23:59:59": -1,
        "2024-09-29 03:00:00": 1_727_578_800,
    }
    check(epoch_second, seconds)
    check(
        lambda text: format_timestamp(epoch_second(text)),
        {text: text for text in seconds},
    )
    check(
        lambda text: format_date(epoch_second(text) * 1000),
        {text: text[:10] for text in seconds},
    )


def test_an_ad_record_is_rejected_for_the_first_reason_that_applies(check):
    accepted = dict.fromkeys(
        [
            "1 a b 2 3",
            "1 a b 2 3 more",
            "1    3",
            "1 a b 2  6",
            "9999999999999 a b 2 3 ",
        ]
    )
    too_few = dict.fromkeys(
        ["", "     ", "1 a b 2", "1 a b 2  ", "x a b 2", "1\ta\tb\t2\t3"],
        "too_few_fields",
    )
    bad_time = dict.fromkeys(
        [" a b 2 3", "-1 a b 2 3", "1.0 a b 2 3", "10000000000000 a b 2 3"], "bad_time"
    )
    check(
        lambda _: reject_reason(),
        {None: "null_value", **accepted, **too_few, **bad_time},
    )


def test_blank_bounds_do_not_apply_and_numbers_count_as_text():
    assert not Condition.from_json(
        '{"startDate": " ", "endDate": null, "more": 1}'
    ).is_bounded
    assert Condition.from_json(
        '{"startDate": 2024, "targetPageFlow": 1.50}'
    ) == Condition("2024", None, "1.50")


@pytest.mark.parametrize(
    "text", [None, "", "[]", '"text"', '{"startDate": "20', '{"startDate": NaN}']
)
def test_a_condition_is_a_json_object(text):
    with pytest.raises(ConditionError):
        Condition.from_json(text)


@pytest.mark.parametrize(
    ("flow", "pairs"),
    [
        ("1,2,1,2", [(1, 2), (2, 1)]),
        ("1", []),
        (None, []),
        ("1, 2,3,4,05", [(3, 4)]),
        (f"1,{2**63}", []),
    ],
)
def test_wanted_pairs_are_neighbouring_plain_ids(flow, pairs):
    assert Condition(flow=flow).page_pairs == pairs


def test_topic_addresses():
    assert Topic.at("kafka://a:1,b:2/clicks") == Topic("a:1,b:2", "clicks", {})
    assert Topic.at("/some/folder") is None
    with pytest.raises(ValueError):
        Topic.at("kafka://a:1")

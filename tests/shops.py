"""Builders for small shop test datasets. All rows are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.sources.schemas import COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

GUEST_USER = 5_000_000_000
GUEST_SESSION = "guest"
BOT = "7"
FEED_START_MS = int(datetime(2024, 1, 22, 8, tzinfo=UTC).timestamp()) * 1000

# The last two values sort in opposite orders as UTF-8 bytes and as UTF-16 code units.
EDGE_CASE_NAMES = ["", "A_b", "é", "￿", "\U0001d518"]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2024-01-07",
    "2024-02-30 10:00:00",
    "2024-01-07T10:00:00",
    "2024-01-07 24:00:00",
    "2024-01-07 23:59:60",
    "2024-01-07 10:00:00\n",
    "2024-01-07 10:00:00.5",
    "2024-1-7 1:2:3",
    "２０２４-01-07 10:00:00",
    "1969-12-31 23:59:59",
    "2024-01-10 00:00:00",
    "2024-01-22 00:00:00",
]
EDGE_CASE_ID_LISTS = ["", ",", ",1", "1,,2", "1,2,,", " 1", "07", "x", "1,1", "-1"]

# Time gaps on both sides of every threshold used by the reports.
PAUSES_SECONDS = [0, 0, 1, 2, 5, 9, 20, 59, 60, 61, 1_799, 1_800, 1_801]
LAGS_MS = [0, 1, 900, 60_000, 60_001, 3_600_000, 3_600_001, 172_800_000, -120_000]


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in COLUMNS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_shop(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every shop table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for table in COLUMNS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_visit(
    session: str | None = "s",
    time: str | None = "2024-01-05 10:00:00",
    page: int | None = 1,
    **overrides,
) -> dict:
    defaults = {
        "date": "2024-01-05",
        "user_id": 1,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
    }
    return {
        **defaults,
        "session_id": session,
        "action_time": time,
        "page_id": page,
        **overrides,
    }


def make_ad_record(
    offset: int,
    elapsed_ms: int,
    user: str = "1",
    ad: str = "1",
    lag_ms: int = 0,
    location: str = "n a",
) -> dict:
    """Build an ad click record whose event time is ``elapsed_ms`` after the start of the feed."""
    click_ms = FEED_START_MS + elapsed_ms
    return {
        "partition_id": offset % 3,
        "record_offset": offset,
        "arrived_at": (click_ms + lag_ms) * 1000,
        "value": f"{click_ms} {location} {user} {ad}",
    }


@cache
def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate shop tables with nulls, duplicates, boundary values and skewed keys.

    One session, one user and one phone number each account for a third of the rows.
    """
    rng = Random(seed)
    ages = [None, -1, 0, 1, 19, 20, 119, 120]
    professions = [None, "", "cook", "Cook"]
    return {
        "user_visit_action": _make_visits(rng),
        "user_info": [
            {
                "user_id": user,
                "username": f"u{user}",
                "age": rng.choice(ages),
                "professional": rng.choice(professions),
            }
            for user in range(1, 36)
        ],
        "product_info": [
            {
                "product_id": product,
                "product_name": rng.choice([None, f'p "{product}", new']),
            }
            for product in range(-1, 28)
        ],
        "city_info": [
            {"city_id": city, "city_name": "a", "area": area}
            for city, area in enumerate(["n", "n", "n_a", "é", None])
        ],
        "report_conditions": _make_task_params(),
        "ad_click_feed": _make_ad_feed(rng),
        "stored_blacklist": [
            {"userid": user} for user in ("3", "nobody", "fifty_one_stored")
        ],
        "counter_store": _make_counters(),
        "ad_fraud_labels": [
            {"userid": str(user), "is_fraud": int(user % 7 == 0)} for user in range(45)
        ],
        "flow_log": _make_line_records(_make_traffic_lines(rng)),
        "text_lines": _make_line_records(_make_text_lines(rng, 150)),
        "small_files": _make_small_files(rng),
    }


def _make_visits(rng: Random) -> list[dict]:
    rows = []
    for session_index in range(150):
        session = (
            EDGE_CASE_NAMES[session_index // 30]
            if session_index % 30 == 1
            else f"s{session_index}"
        )
        user = rng.randint(1, 40)
        if session_index % 3 == 0:
            session, user = GUEST_SESSION, GUEST_USER
        day = rng.choice([4, 5, 9, 10, 11, 17, 21, 22, 22, 22, 23])
        action_time = datetime(2024, 1, day, rng.choice([8, 9, 23]), rng.randrange(60))
        page, order_id_lists = 1, ("1", "1")
        for _ in range(rng.randint(1, 16)):
            recorded_at = action_time + timedelta(days=rng.choice([0] * 9 + [2]))
            row = make_visit(
                session,
                str(action_time),
                page,
                user_id=user,
                date=str(recorded_at.date()),
                city_id=rng.randint(0, 5),
            )
            action_draw = rng.random()
            if action_draw < 0.6:
                product = rng.randint(1, 30)
                row.update(click_product_id=product, click_category_id=product % 13)
            if 0.57 < action_draw < 0.77:
                order_id_lists = _make_id_list(rng, 6), _make_id_list(rng, 12)
                row.update(
                    order_category_ids=order_id_lists[0],
                    order_product_ids=order_id_lists[1],
                )
            if 0.74 < action_draw < 0.88:
                row.update(
                    pay_category_ids=order_id_lists[0],
                    pay_product_ids=order_id_lists[1],
                )
            if action_draw > 0.86:
                row["search_keyword"] = rng.choice(
                    ["tea", " TEA ", "\ttea", "É", "é", "é", " ", ""]
                )
            if rng.random() < 0.1:
                row[rng.choice(list(row))] = None
            if rng.random() < 0.04:
                row["action_time"] = rng.choice(EDGE_CASE_TIMESTAMPS)
            rows += [row] * rng.choice([1] * 19 + [2])
            action_time += timedelta(seconds=rng.choice(PAUSES_SECONDS))
            page = (
                page % 7 + 1
                if rng.random() < 0.6
                else rng.choice([page, 1, 9, rng.randint(1001, 1012)])
            )
            user = rng.randint(1, 40) if rng.random() < 0.01 else user

    # Add more duplicates of one row than fit in a slice, and three overlapping orders of well over 100 products.
    rows += [
        make_visit(
            GUEST_SESSION,
            "2024-01-22 08:30:00",
            2,
            user_id=GUEST_USER,
            click_category_id=2,
        )
    ] * 260
    for first_product_id in (1, 5, 139):
        product_ids = ",".join(
            map(str, range(first_product_id, first_product_id + 140))
        )
        rows.append(make_visit(order_category_ids="1", order_product_ids=product_ids))
    rng.shuffle(rows)
    return rows


def _make_id_list(rng: Random, max_id: int) -> str:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_ID_LISTS)
    return ",".join(str(rng.randint(1, max_id)) for _ in range(rng.randint(1, 6)))


def _make_task_params() -> list[dict]:
    params_by_task = {
        "all": {
            "startDate": "",
            "endDate": "  ",
            "targetPageFlow": "1,2,3,4,5,6,7",
            "extra": [1],
        },
        "dates": {
            "startDate": "2024-01-05",
            "endDate": "2024-01-10",
            "targetPageFlow": "1,2,1,2,2",
        },
        "exact_end": {
            "endDate": "2024-01-22 08:30:00",
            "targetPageFlow": "2,2,3, 4,05,6,7,",
        },
        "exact_start": {
            "startDate": "2024-01-22 08:30:00",
            "endDate": None,
            "targetPageFlow": "2,2,3",
        },
        "reversed": {
            "startDate": "2024-01-20",
            "endDate": "2024-01-05",
            "targetPageFlow": "1,2",
        },
        "numbers": {"startDate": 2024, "targetPageFlow": 1},
        "nothing": {},
    }
    json_by_task = {
        task_id: json.dumps(params) for task_id, params in params_by_task.items()
    }
    json_by_task |= {"missing": None, "cut_off": '{"startDate": "20', "list": "[1]"}
    return [
        {"task_id": task_id, "params_json": params_json}
        for task_id, params_json in json_by_task.items()
    ]


def _make_ad_feed(rng: Random) -> list[dict]:
    clicks = []
    for _ in range(900):
        hour = rng.choice([0, 0, 0, 1, 15, 16, 24, 25, 48, 49])
        elapsed_ms = (
            hour * 3_600_000
            + rng.randrange(60) * 60_000
            + rng.choice([0, 0, 1, 9_999, 10_000, 59_999])
        )
        user = rng.choice(
            [
                BOT,
                str(rng.randint(1, 40)),
                rng.choice([str(GUEST_USER), "07", *EDGE_CASE_NAMES]),
            ]
        )
        ad = rng.choice(
            ["1", "1", "2", "10", str(rng.randint(3, 25)), 'q"\\', *EDGE_CASE_NAMES[1:]]
        )
        location = rng.choice(["n a", "n a", "n a_b", "n_a b", "é a", " "])
        clicks.append((elapsed_ms, user, ad, rng.choice([5] * 12 + LAGS_MS), location))

    # Add users on both sides of each daily click limit, and one who clicks another ad after exceeding it.
    clicks_per_user = {
        "fifty": 50,
        "fifty_one": 51,
        "fifty_one_stored": 51,
        "ninety_nine": 99,
        "opened": 30,
        BOT: 250,
    }
    for user, n_clicks in clicks_per_user.items():
        clicks += [(i * 700, user, "1", 0, "n a") for i in range(n_clicks)]
    clicks += [(30_000 + i * 1_000, "fifty_one", "2", 0, "n a") for i in range(20)]

    # Add a chain of users in which adjacent pairs share three click timestamps, except one pair that shares only two.
    for edge in range(6):
        for click_index in range(3 if edge != 3 else 2):
            clicks += [
                (777 + edge * 10 + click_index, f"ring{edge + endpoint}", "2", 0, "n a")
                for endpoint in (0, 1)
            ]
    clicks += [
        (*click[:3], click[3] + rng.choice(LAGS_MS[:7]), click[4])
        for click in clicks[:60]
    ]

    records = [
        make_ad_record(offset, *click)
        for offset, click in enumerate(sorted(clicks, key=lambda c: c[0] + c[3]))
    ]
    for record in rng.sample(records, 200):
        record["arrived_at"] += rng.choice([1, 999])
    start_ms = FEED_START_MS
    edge_case_values = [
        None,
        "",
        "     ",
        "1 a b 2",
        "1 a b 2 ",
        f"{start_ms} n a 1  x",
        f"{start_ms} n a 1 1 extra ",
        "0 n a 1 1",
    ]
    edge_case_values += [
        f"{timestamp} n a 1 1"
        for timestamp in (
            "",
            "soon",
            f"+{start_ms}",
            start_ms // 1000,
            start_ms * 1000,
            "１２",
            "9" * 13,
        )
    ]
    edge_case_values += [f"{start_ms}\tn\ta\t1\t1", f"{start_ms} n a 1 1\n"]
    return records + [
        {**make_ad_record(len(records) + i, i), "value": value}
        for i, value in enumerate(edge_case_values)
    ]


def _make_counters() -> list[dict]:
    counters = [
        ("date:user:ad:clickcount", "2024-01-22_opened_1", 70),
        ("date:user:ad:clickcount", "2024-01-22_fifty_1", 49),
        ("date:user:ad:clickcount", "2024-01-22_silent_1", 500),
        ("date:area:city:ads", "2024-01-22_n_a_b_1", 5),
        ("date:area:city:ads", "2024-01-22_ninety_nine_1", 5),
        ("date:area:city:ads", "untouched", 0),
        ("other", "2024-01-22_n_a_1", 9),
    ]
    return [
        {"hash_key": key, "hash_field": field, "amount": amount}
        for key, field, amount in counters
    ]


def _make_traffic_lines(rng: Random) -> list[str]:
    edge_case_sizes = [
        "+5",
        "-7",
        "007",
        " 5",
        "5 ",
        "1.0",
        "1e3",
        "",
        "-",
        "５",
        str(2**40),
        str(2**63),
    ]
    lines = ["", "\t\t\t\t\t", "time\tphone\taddress\tup\tdown\tstatus", "t\t01\t1\t2"]
    for _ in range(400):
        phone = rng.choice(
            [
                "000",
                f"0{rng.randint(1, 90)}",
                rng.choice([*EDGE_CASE_NAMES, " 01", "01"]),
            ]
        )
        sizes = [
            (
                rng.choice(edge_case_sizes)
                if rng.random() < 0.1
                else str(rng.randint(0, 9))
            )
            for _ in range(2)
        ]
        fields = ["t", phone, *["host"] * rng.randint(0, 3), *sizes, "200"]
        lines.append("\t".join(fields) + rng.choice(["", "", "\t\t"]))
    return lines


def _make_text_lines(rng: Random, count: int) -> list[str]:
    words = ["the"] * 6 + ["The", "a\tb", "a b", "end.", "é", *EDGE_CASE_NAMES]
    return [" ".join(rng.choices(words, k=rng.randint(0, 8))) for _ in range(count)] + [
        "   "
    ]


def _make_line_records(lines: list[str]) -> list[dict]:
    return [
        {"file_name": f"f{i % 3}", "line_no": i // 3 + 1, "line": line}
        for i, line in enumerate(lines)
    ]


def _make_small_files(rng: Random) -> list[dict]:
    files = {
        "empty.txt": b"",
        "one_ending.txt": b"\n",
        "two_endings.txt": b"a\r\r\n",
        "marked.txt": b"\xef\xbb\xbfthe\xe2\x80\xa8the",
        "_hidden.txt": b"hidden",
        ".hidden": b"hidden",
        "broken.txt": b"the \xff",
        "surrogate.txt": b"\xed\xa0\x80",
        "a b+c%20é.txt": b"the",
        "upper.TXT": b"the",
        "large.bin": rng.randbytes(1_200_000),
    }
    files |= {f"part{i}.bin": rng.randbytes(200_000) for i in range(9)}
    for i in range(30):
        files[f"note{i}.txt"] = (
            rng.choice(["\n", "\r\n", "\r"])
            .join(_make_text_lines(rng, 3)[: i % 5])
            .encode()
        )
    return [
        {"path": f"inbox/shop{len(name) % 2}/{name}", "content": content}
        for name, content in files.items()
    ]

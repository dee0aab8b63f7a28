"""Generators for small raw tables of edge-case values.

All data is synthetic, including the email addresses and corrupted lines.
Keys are low-cardinality and skewed towards one value to produce many duplicates, ties and hot keys.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-04-01",
    "2025-02-30T10:00:00Z",
    "2025-04-01T10:00:00",
    "2025-04-01T10:00:00.5Z",
    "2025-04-01T10:00:00+01:00",
    "2025-04-01T24:00:00Z",
]
EVENT_TYPES = [
    *["page_view"] * 5,
    *["purchase", "signup"] * 2,
    "error",
    "Purchase",
    "é ",
    "",
    None,
]
USERS = [*["hot"] * 8, *(f"u{n}" for n in range(14)), "U1", "é", "", None]
DATES = [
    *(
        f"2025-{month:02d}-{day:02d}"
        for month in (1, 2, 3, 4)
        for day in (1, 20, 25, 27)
    ),
    "2025-03-30 23:59:59",
    "2025-02-30",
    "2025-4-2",
    "26.01.2025",
    "n/a",
    "",
    None,
]
STATUSES = ["NEW", "NEW", "SHIPPED", "SHIPPED", "RETURNED", "new", " NEW", None]
EMAILS = ["a@shop.test", " A@Shop.test ", "b@shop.test", "junk", "", None]
WORDS = "disk Disk full queue naïve сервер 磁盘 err_42 x the of 3.5".split()


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    events = (
        _add_duplicates(rng, [_generate_event(rng) for _ in range(900)])
        + _generate_error_burst()
    )
    extract_times = [datetime(2025, month, 1, 2) for month in (1, 2, 3, 4)]
    load_times = [datetime(2025, 4, day, 18) for day in (3, 10, 17)]
    return {
        "raw_events": events,
        "event_lines": [
            (index, f"log {index % 3}.jsonl", event[-1], _generate_log_line(rng, event))
            for index, event in enumerate(events[:300])
        ],
        "metric_lines": [
            *(
                (index, rng.choice("aabc"), _generate_metric_line(rng))
                for index in range(80)
            ),
            (80, "blank", " "),
            (81, "broken", "{"),
            (82, "undated", '{"event_count": 1}'),
        ],
        "raw_customers": _generate_customers(rng),
        "customer_extracts": [
            (*customer, extracted_at)
            for extracted_at in [*extract_times, extract_times[1] + timedelta(hours=5)]
            for customer in _generate_customers(rng)
        ],
        "raw_products": [
            (
                _generate_skewed_key(rng, 14),
                rng.choice(["red kettle", "Blue kettle", "red tent", "", None]),
                rng.choice(["Home", "Home", "home", "Outdoor", "", None]),
            )
            for _ in range(30)
        ],
        "raw_orders": _add_duplicates(
            rng, [_generate_order(rng, DATES) for _ in range(90)]
        ),
        "order_loads": [
            (
                100 * load_index + index,
                *_generate_order(rng, DATES[: 10 + 3 * load_index] + DATES[17:]),
                loaded_at,
            )
            for load_index, loaded_at in enumerate(load_times)
            for index in range(60)
        ],
        "raw_order_items": _add_duplicates(
            rng, [_generate_order_line(rng) for _ in range(330)]
        ),
        "doc_files": _generate_documents(rng),
        "search_requests": [
            _generate_request(rng, request_id) for request_id in range(50)
        ],
        "stop_words": [("the",), ("of",)],
    }


def _generate_skewed_key(rng: Random, num_keys: int) -> int | None:
    return rng.choices([2**40, None, 2**40 + rng.randrange(num_keys)], [30, 5, 65])[0]


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_event(rng: Random) -> tuple:
    day_offset = rng.choice([-5000, -20, -3, -2, -1, 0, 0, 1, 6, 7, 14, 19, 22])
    seconds = rng.choice([-1801, -1800, -1, 0, 0, 60, 120, 121, 1800, 3601, 40_000])
    event_time = datetime(2025, 4, 1) + timedelta(day_offset, seconds)
    raw_timestamp = event_time.isoformat() + rng.choice([*"ZZZZZZ", "+09", "-0330"])
    return (
        rng.choice([f"e{rng.randrange(600)}"] * 8 + ["", None]),
        rng.choice(USERS),
        rng.choice(EVENT_TYPES),
        rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.1 else raw_timestamp,
        rng.choice(
            [f"s{rng.randrange(6000)}"] * 9
            + [f"s{day_offset}"] * (day_offset > 7)
            + ["", None]
        ),
        event_time
        + timedelta(seconds=rng.choice([-0.5, 0, 30, 900, 900.9, 901, 2 * 86_400])),
    )


def _generate_error_burst() -> list[tuple]:
    """Generate errors in four consecutive five-minute windows across midnight, and later in two."""
    event_times = [
        datetime(2025, 4, 10) + timedelta(minutes=n) for n in (-10, -1, 0, 5, 15, 20)
    ]
    return [(None, None, "error", f"{ts.isoformat()}Z", None, ts) for ts in event_times]


def _generate_log_line(rng: Random, event: tuple) -> str:
    fields = list(
        zip(["event_id", "user_id", "event_type", "timestamp", "session_id"], event)
    )
    fields += [("user_id", 42)] * (rng.random() < 0.1) + [
        ("client", {"event_type": "nested"})
    ]
    return _maybe_corrupt_line(
        rng, json.dumps(dict(rng.sample(fields, rng.choice([4, 6, 6, 6]))))
    )


def _generate_metric_line(rng: Random) -> str:
    fields = {
        "event_date": rng.choice(DATES),
        "event_type": rng.choice([*EVENT_TYPES, "unknown"]),
        "event_count": rng.choice([0, 3, 7, -2, 2**40, 2**70, 2.5, "9", None]),
        "unique_users": rng.choice([1, 2, True, None]),
    }
    sampled_fields = rng.sample([*fields.items()], rng.randint(3, 4))
    return _maybe_corrupt_line(rng, json.dumps(dict(sampled_fields)))


def _maybe_corrupt_line(rng: Random, line: str) -> str:
    malformed_lines = [
        "",
        " \t",
        line[:-5],
        f"{line} x",
        f"[{line}]",
        f"{line},{line}",
        "null",
        "7",
    ]
    return rng.choice([line] * 20 + [f"  {line}\t", "{}", *malformed_lines])


def _generate_customers(rng: Random) -> list[tuple]:
    """Generate one extract of mostly stable customers; some may be updated, missing or duplicated."""
    ids = [2**40 + n for n in range(20) if rng.random() < 0.8]
    customers = []
    for key in [*ids, *rng.sample(ids, 2), None, None]:
        attribute_rng = Random(key) if key and rng.random() < 0.7 else rng
        email = attribute_rng.choice(EMAILS + [f"{key}@shop.test"] * 8)
        location = attribute_rng.choice(["Oslo", "oslo", None]), attribute_rng.choice(
            ["N", "n", "S", "", None]
        )
        name = rng.choice([" zoë", "Иван", None]), rng.choice(["Li", "  "])
        customers.append((key, *name, email, *location, rng.choice(DATES)))
    return customers


def _generate_order(rng: Random, dates: list[str | None]) -> tuple:
    updated_at = datetime(2025, 4, 27, 12) - timedelta(
        seconds=rng.choice([0, 0.5, 90, 86_400])
    )
    attributes = (
        rng.choice(dates),
        rng.choice(STATUSES),
        rng.choice([updated_at] * 6 + [None]),
    )
    return _generate_skewed_key(rng, 60), _generate_skewed_key(rng, 24), *attributes


def _generate_order_line(rng: Random) -> tuple:
    quantity = rng.choice([1, 1, 2, 3, 0, -1, -4, None])
    price = rng.choice(["0.10", "19.99", "5.00", "-7.25", "0", "9999999999.99", None])
    return (
        _generate_skewed_key(rng, 50),
        _generate_skewed_key(rng, 16),
        quantity,
        price and Decimal(price),
    )


def _text(rng: Random, num_words: int) -> str:
    return " ".join(
        rng.choice([*WORDS, f"w{rng.randrange(30)}"]) for _ in range(num_words)
    )


def _generate_documents(rng: Random) -> list[tuple]:
    contents = {f"note_{n}.md": _text(rng, rng.choice([2, 8, 70])) for n in range(20)}
    contents |= {f"copy {n}.md": " Disk full\r\nqueue \U0001f600　" for n in range(13)}
    contents |= {
        "a.md": "",
        "a-b.md": "the of",
        "on-call_team's 2nd.md": "disk",
        "É.v2.md": "disk",
    }
    contents |= {"old/hidden.md": "secret", "upper.MD": "secret", "plain.txt": "secret"}
    modified_times = [datetime(2025, 3, 31, 23, 59, 59), datetime(2025, 4, 1)]
    return [(path, text, rng.choice(modified_times)) for path, text in contents.items()]


def _generate_request(rng: Random, request_id: int) -> tuple:
    edge_case_queries = [
        "disk full",
        " DISK ",
        "secret",
        " Secret",
        "the of",
        "??",
        "  ",
        "x",
        "",
        None,
    ]
    query = rng.choice([rng.choice(edge_case_queries), _text(rng, rng.randint(1, 4))])
    k = rng.choice([None, None, 1, 5, 10, 0, 11])
    return request_id, query, k, datetime(2025, 4, 1, 0, request_id)

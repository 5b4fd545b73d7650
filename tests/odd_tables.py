"""Small input tables made up mostly of edge cases: nulls, blanks, duplicates, ties and malformed JSON.

All values, including the deliberately corrupted text, are synthetic test data.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, day

_FIELD_VALUES = {
    "id": [None, "", " ", "A", *"abcdefghijklmnopqrstuvwxyz"],
    "name": [None, "", "Hop Hut", 'The "Tap"\\', "Two\nLines", "🍺 Bar", "{not json}"],
    "brewery_type": [None, "", " ", "micro", "micro", "Micro ", "brewpub"],
    "street": [None, "", "1 Main St"],
    "city": [
        None,
        "",
        "007",
        "7",
        "Völdan",
        "Vo\u0308ldan",
        "voldan",
        "Veldan",
        "\tİlvor",
        "東京",
        "St. Vel",
        "st vel",
    ],
    "state": [None, "  ", "North", "north ", "N.", "--"],
    "postal_code": [None, "", "00123", "45"],
    "country": [None, "Ürland", "URLAND", "UR", "\u00a0ur"],
    "longitude": [None, 0.0, -180.0, 12.5, 12.6, 181.0, float("nan")],
    "latitude": [None, 0.0, 90.0, 47.25, -91.0],
    "phone": [
        None,
        "n/a",
        *[f"(555) {number}" for number in range(150)],
        *[f"555-{number}" for number in range(150)],
    ],
    "website_url": [
        None,
        "",
        *[f" HTTP://{number}.example" for number in range(300)],
        "http://1.example",
    ],
}

_MALFORMED_RECORDS = [
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "<html>",
    '{"id": "cut',
    '{"id": "a"} {"id": "b"}',
    '{"id": "a"}]',
]
_MALFORMED_FILES = [
    *_MALFORMED_RECORDS,
    "[]",
    '["a", "b"]',
    '[{"id": "a"}, null]',
    '[{"id": "a"}, 1]',
    '[[{"id": "a"}]]',
    "[{},",
]

_ALIASES = [
    ("country", "UR", "Ürland"),
    ("country", "ur", "Urland"),
    ("country", "ur ", "URLAND"),
    ("country", "urland", "Urland"),
    ("state", "N.", "North"),
    ("state", "north", "Up"),
    ("state", "up", "Top"),
    ("state", "--", " "),
    ("city", "007", "7"),
    ("city", "7", "007"),
    ("city", "Veldan", "007"),
    ("city", "Völdan", "St. Vel"),
    ("city", None, "x"),
    ("City", "voldan", "x"),
    (None, "voldan", "x"),
]


def _record(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _FIELD_VALUES.items()}


def _random_json_record(rng: random.Random) -> dict:
    """Generate a record with random schema drift: missing keys, type mismatches and extra keys."""
    record = {
        name: value
        for name, value in _record(rng).items()
        if value == value and rng.random() < 0.9
    }
    drifted_fields = {
        "postal_code": 123,
        "city": 7,
        "brewery_type": True,
        "name": {"first": ["a", 1]},
        "longitude": rng.choice(["12.5", "unknown", " 1", True, [1], 3]),
        "taps": rng.choice([4, 2**40]),
        "rating": rng.choice([4, 4.5]),
        "tags": ["a", "b"],
        "owner": {"since": 1999},
        "Taps": False,
        "mixed": rng.choice([1, "1", None]),
        "nothing": None,
    }
    return record | dict(
        rng.sample(sorted(drifted_fields.items()), rng.choice([0, 0, 1, 3]))
    )


def _random_json_array(rng: random.Random, **json_kwargs) -> str:
    return json.dumps(
        [_random_json_record(rng) for _ in range(rng.randint(1, 5))], **json_kwargs
    )


def _random_pulls(rng: random.Random) -> list[dict]:
    rows = []
    for fetch_id in range(200):
        day_number = rng.choice([2, 3, 3, 5, 9])
        hours = rng.choice([0, 1, 23.5, 24])
        times = {
            "fetched_at": at(day_number, hours),
            "landed_at": at(day_number, hours + rng.choice([0, 24, 24.001, 70])),
        }
        rows += [
            {
                "fetch_id": fetch_id,
                "pull_date": day(day_number),
                **times,
                **_record(rng),
            }
        ] * rng.choice([1, 1, 1, 2])
    return rows


def _random_pages(rng: random.Random) -> list[dict]:
    terminal_responses = [
        (200, "[]"),
        (200, "[ ]"),
        (500, '{"error": 1}'),
        (503, "<html>"),
        (200, '[{"id": '),
        (None, None),
    ]
    terminal_responses += [
        (200, None),
        (404, '[{"id": "a"}]'),
        (200, '{"id": "a"}'),
        (200, "null"),
        (None, "[]"),
        (200, ""),
    ]
    mixed_response = (
        200,
        '[{"id": "a"}, 7, null, "{\\"id\\": \\"a\\"}", {"id": "a"}, {"id": 7}, {"id": 7}, []]',
    )
    attempts = [
        (feed_id, day_number, attempt)
        for feed_id in range(12)
        for day_number in (1, 2)
        for attempt in range(6)
    ]
    rows = []
    for feed_id, day_number, attempt in rng.sample(attempts, 60):
        for page in rng.sample(range(6), rng.choice([1, 5, 6, 6])):
            is_terminal = rng.random() < (0.8 if page > 3 else 0.2)
            status, body = (
                rng.choice(terminal_responses)
                if is_terminal
                else rng.choice([(200, _random_json_array(rng))] * 9 + [mixed_response])
            )
            key = {
                "feed_id": feed_id,
                "pull_date": day(day_number),
                "attempt": attempt,
                "page": page,
            }
            rows += [
                {
                    **key,
                    "fetched_at": at(day_number, attempt / 2),
                    "status": status,
                    "body": body,
                }
            ] * rng.randint(1, 2)
    return rows


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    contents = [_random_json_array(rng, indent=2) for _ in range(25)] + [
        json.dumps(_random_json_record(rng)),
        "[{}]",
        *_MALFORMED_FILES,
    ]
    payloads = [
        json.dumps(_random_json_record(rng), ensure_ascii=False) for _ in range(100)
    ] + ["{}", "[{}]", *_MALFORMED_RECORDS]
    tables = {
        "breweries": [
            {
                "record_id": i - 20,
                **_record(rng),
                **({"id": f"own-{i}"} if i % 3 else {}),
            }
            for i in range(250)
        ],
        "brewery_pulls": _random_pulls(rng),
        "api_pages": _random_pages(rng),
        "bronze_files": [
            {"file_id": file_id, "landed_at": at(1), "content": content}
            for file_id, content in enumerate(contents + rng.sample(contents, 10), -3)
        ],
        "bronze_lines": [
            {
                "line_id": line_id,
                "landed_at": at(1 if payload == "{}" else 2, rng.randint(0, 72)),
                "payload": payload,
            }
            for line_id, payload in enumerate(payloads + rng.sample(payloads, 10))
        ],
        "location_aliases": [
            {
                "alias_id": alias_id,
                "location_field": field,
                "raw_name": raw,
                "canonical_name": canonical,
            }
            for alias_id, (field, raw, canonical) in enumerate(_ALIASES)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        arrow_table = pa.Table.from_pylist(rows)
        fields = [
            f.with_type(pa.int32()) if f.name in ("attempt", "page", "status") else f
            for f in arrow_table.schema
        ]
        pq.write_table(
            arrow_table.cast(pa.schema(fields)), output_dir / f"{name}.parquet"
        )

"""Builders for small test snapshots. All data, including the corrupt records, is synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from corkboard import schema
from corkboard.operators.cleaning import PIN_CLEANING_RULES
from corkboard.sources.snapshot import export_name
from tests.support import STORED_TYPES, at, make_message, make_pin

_SCHEMAS = {
    "pin_source": schema.WIRE_SCHEMA,
    "pin_requests": schema.REQUEST_SCHEMA,
    "pin_topic": schema.MESSAGE_SCHEMA,
    "offset_commits": schema.COMMIT_SCHEMA,
    "pin_archive": schema.DOCUMENT_SCHEMA,
    "pin_serving": schema.record_schema(schema.SERVING_COLUMNS, **STORED_TYPES),
    "pin_appended": schema.record_schema(schema.APPENDED_COLUMNS, **STORED_TYPES),
}

_IDS = ["hot"] * 7 + ["HOT", "hot ", "", None, "é", "🌿", *(f"p{n}" for n in range(8))]
_TAGS = ["a", "B", " b ", "Crème", "", "d", "e", "山", "f g"]
_EDGE_CASE_VALUES = {
    "category": ["Art", "art ", "food", "", " "],
    "index": [0, -1, 2**31 - 1, 2**31, -(2**31), 2**62],
    "title": [
        "",
        "[x]",
        "{y}",
        'a "b" \\',
        "Easy HANDMADE",
        "no title data available.",
        "🌿" * 21,
    ],
    "description": [
        "",
        "easy-weekend\nhandmade easy",
        "uneasy weekend",
        "No Title Data Available",
    ],
    "follower_count": [
        "7000",
        "1.5k",
        "5K",
        "3000M",
        "k",
        "-3",
        "1e3",
        " 4 ",
        "12.",
        ".5k",
        "",
    ],
    "is_image_or_video": ["video", "Video", "story", ""],
    "image_src": [
        "http://A.example:8/x",
        "https://b.example?q",
        "HTTP://c",
        "https:///",
        "httpx",
    ],
    "downloaded": [0, 0, 2, -1],
    "save_location": [
        "Local save in ",
        "x Local save in Local save in y",
        "/data/art",
        "",
    ],
}
_INVALID_BODIES = [
    "",
    " ",
    "[]",
    "{}",
    "[null]",
    "[1]",
    "null",
    "42",
    '"x"',
    "ping",
    '{"a": ',
    "[{}, 1]",
]


def write_snapshot(folder: Path, **tables: list[dict]) -> Path:
    """Write the given tables as a Parquet snapshot. Omitted tables are written empty."""
    for name, table_schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        table = table.rename_columns(
            [export_name(column) for column in table.column_names]
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def _random_pin(rng: random.Random) -> dict:
    record = make_pin(rng.choice(_IDS))
    if rng.random() < 0.3:
        return record
    record["tag_list"] = ",".join(rng.choices(_TAGS, k=rng.randrange(7)))
    for name in rng.sample(sorted(_EDGE_CASE_VALUES), k=rng.randrange(5)):
        record[name] = rng.choice(
            [*_EDGE_CASE_VALUES[name], None, PIN_CLEANING_RULES.placeholders.get(name)]
        )
    return record


def _random_stored_pin(rng: random.Random) -> dict:
    followers = rng.choice([7000, 7000, 7000, None, -(2**31), 2**31 - 1, 0, 1, 70_000])
    return {
        **_random_pin(rng),
        "follower_count": followers,
        "save_location": "/data/art",
    }


def _random_body(rng: random.Random) -> str:
    record = _random_pin(rng)
    random_value = rng.random()
    if random_value < 0.1:
        return rng.choice(_INVALID_BODIES)
    if random_value < 0.2:
        return json.dumps(
            [record, rng.choice([None, _random_pin(rng), _random_pin(rng)])]
        )
    if random_value < 0.35:
        record[rng.choice(schema.FIELDS)] = rng.choice(
            ["7", "+7", 7.5, True, [1, "a"], {"b": 1}]
        )
    elif random_value < 0.55:
        unknown_fields = [
            ("ratio", 1),
            ("ratio", 1.0),
            ("client", 3),
            ("client", "3"),
            ("Title", None),
        ]
        record.update([rng.choice(unknown_fields)])
    return json.dumps(
        record, ensure_ascii=rng.random() < 0.7, indent=rng.choice([None, None, 1])
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with a hot pin ID, ties, nulls, duplicates and late rows."""
    rng = random.Random(seed)

    def random_timestamp():
        seconds = rng.choice(
            [0, 1, 59, 60, 61, 120, 600, 720, 720.000001, 1321, 3600, 86_399.5]
        )
        return at(days=rng.choice([0, 0, 1, 5, 6, 7, 9]), seconds=seconds)

    def random_offset():
        return rng.choice([0, 65_500, 2**40]) + rng.randrange(80)

    positions = sorted(
        {(rng.choice([0, 0, 0, 1, 5]), random_offset()) for _ in range(400)}
    )
    payloads = [
        rng.choice([None, b"\xff\xfe"]) if rng.random() < 0.03 else _random_body(rng)
        for _ in positions
    ]
    commits = [
        (
            rng.choice(["archiver", "audit"]),
            rng.choice([0, 5, 9]),
            random_offset(),
            random_timestamp(),
        )
        for _ in range(40)
    ]
    keys = [f"api_data/{n * 3}.json" for n in range(150)] + [
        "notes.txt",
        f"api_data/{10**18}.json",
    ]
    return {
        "pin_source": [_random_pin(rng) for _ in range(200)],
        "pin_requests": [
            {
                "request_id": n,
                "received_at": random_timestamp(),
                "body": _random_body(rng) if n else None,
            }
            for n in range(150)
        ],
        "pin_topic": [
            make_message(payload, position[1], position[0], random_timestamp())
            for position, payload in zip(positions, payloads)
        ],
        "offset_commits": [
            dict(zip(schema.COMMIT_SCHEMA.names, row)) for row in commits * 2
        ],
        "pin_archive": [
            {
                "object_key": key,
                "written_at": random_timestamp(),
                "body": _random_body(rng),
            }
            for key in keys
        ],
        "pin_serving": [_random_stored_pin(rng) for _ in range(45)],
        "pin_appended": [_random_stored_pin(rng) for _ in range(60)] + [{}, {}],
    }

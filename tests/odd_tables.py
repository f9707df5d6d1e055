"""Small edge-case tables with nulls, duplicates, ties, skewed keys, boundary IDs and unusual strings.

All values, including the malformed export lines, are synthetic.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymark.sources.tables import (
    CAMERAS,
    DETECTION_FEED,
    DETECTION_LINES,
    DETECTIONS,
    LOCATION_UPDATES,
    LOCATIONS,
)
from tests.support import build_arrow_table

SCHEMAS = {
    **{
        table.name: to_arrow_schema(table.schema)
        for table in (
            DETECTIONS,
            LOCATIONS,
            CAMERAS,
            DETECTION_FEED,
            LOCATION_UPDATES,
            DETECTION_LINES,
        )
    },
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_partkey": pa.int64(),
            "l_returnflag": pa.string(),
            "l_shipdate": pa.timestamp("us"),
        }
    ),
    "part": pa.schema({"p_partkey": pa.int64(), "p_brand": pa.string()}),
}

LEAST, GREATEST = -(2**63), 2**63 - 1
LOCATION_IDS = [101, 101, 101, 101, None, 0, -5, 7, 8, 9, LEAST, GREATEST]
CAMERA_IDS = [1, 1, 1, None, 0, 2, 3, 10, GREATEST]
DETECTION_IDS = [None] * 12 + [0] * 12 + [LEAST, GREATEST, *range(1, 200)]
NAMES = [
    None,
    "",
    " ",
    "not found",
    "null",
    "Quay",
    "quay",
    "Quay ",
    "Dock, north",
    "Zoë",
    "ｚ",
    "🚲",
]
ITEMS = [
    "car",
    "car",
    "car",
    None,
    "",
    "null",
    "Car",
    "car ",
    " c\t ar",
    "c ar",
    'a,"b"',
    "É",
    "é",
    "ｚ",
    "🚲",
]
MODELS = [None, "dome", "DOME", "bullet", "not found"]

# Timestamps around clock resets, a daylight-saving gap, week boundaries and job cutoffs.
MOMENTS = [
    datetime(1969, 12, 31, 23, 59, 45),
    datetime(2000, 1, 1),
    datetime(2025, 3, 9, 1, 59, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 16, 23, 59, 30),
    datetime(2025, 3, 23, 23, 59, 30),
    datetime(2025, 3, 27, 23, 59, 30),
    datetime(2025, 3, 31, 11, 59, 30),
    datetime(2025, 4, 2, 11, 59, 30),
]
TIMES = [None] * 4 + [
    base_time + timedelta(seconds=seconds)
    for base_time in MOMENTS
    for seconds in (0, 0.000001, 30, 60, 90.000001)
]

FIELDS = [
    *(
        "101",
        "101",
        "7",
        "0",
        "-0",
        "+101",
        "00101",
        " 101",
        "101 ",
        "101.0",
        "-5",
        "",
        "null",
        "abc",
        "１２",
        "7\n",
    ),
    *(
        str(2**31 - 1),
        str(2**31),
        str(-(2**31)),
        str(GREATEST),
        str(GREATEST + 1),
        str(LEAST),
        "0" * 25 + "9",
    ),
    *("1.", ".5", ".", "1e3", "1E-2", "1e", " 2.5 ", "\t2.5", "2.5d", "0x1F", "1_000"),
    *("NaN", "nan", "-NaN", "Infinity", "+Infinity", "-Infinity", "inf"),
    *("true", "TRUE", "tRuE", "false", "False", " true", "yes", "t", "1", "falſe"),
]


def generate_edge_case_tables(seed):
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count, *value_pools):
        rows = [tuple(rng.choice(pool) for pool in value_pools) for _ in range(count)]
        rows += (
            rng.choices(rows, k=count // 5)
            + [rows[0]] * 9
            + [(None,) * len(value_pools)] * 2
        )
        return rng.sample(rows, len(rows))

    detections = (
        generate_rows(400, LOCATION_IDS, CAMERA_IDS, DETECTION_IDS, ITEMS, TIMES)
        + _generate_daily_spike()
        + _generate_resend_chain()
    )
    feed_rows = (
        generate_rows(
            200,
            LOCATION_IDS,
            CAMERA_IDS,
            [*DETECTION_IDS, *range(200, 260)],
            ITEMS,
            TIMES,
        )
        + detections[:60]
    )
    arrival_times = [
        datetime(2025, 4, day, hour) for day in (1, 2, 3) for hour in (0, 12)
    ]
    known_location_ids = [
        *(location_id for location_id in LOCATION_IDS if location_id not in (9, LEAST)),
        *range(20, 40),
    ]
    updates = [
        (update_id, *row)
        for update_id, row in enumerate(
            generate_rows(80, [*LOCATION_IDS, 20, 50], NAMES, TIMES)
        )
    ]
    lines = [
        ",".join(rng.choices(FIELDS, k=rng.choice([8] * 9 + [1, 7, 9])))
        for _ in range(400)
    ]
    lines += [None, "", "," * 7, *lines[:20]]
    return {
        "detections": detections,
        "locations": generate_rows(40, known_location_ids, NAMES),
        "cameras": generate_rows(
            12, [1, 2, 3, None, GREATEST], TIMES[2:8], LOCATION_IDS, MODELS
        ),
        "detection_feed": [
            (delivery_id, rng.choice([1, 2, 5]), rng.choice(arrival_times), *row)
            for delivery_id, row in zip(
                rng.sample(range(-500, 500), len(feed_rows)), feed_rows
            )
        ],
        "location_updates": updates + updates[:10],
        "detection_lines": [
            (i, f"file{i % 3}", i // 3 + 1, text) for i, text in enumerate(lines)
        ],
        "lineitem": [
            (rng.randrange(9), *row)
            for row in generate_rows(
                90, [1, 2, None], [1, 2, 3, 4, None], ["A", "", None], TIMES[2:7]
            )
        ],
        "part": [(1, "Brand#1"), (2, None), (3, "not found")],
    }


def build_detections(*rows):
    """Build detection rows with unique IDs from (location ID, camera ID, item, timestamp) tuples."""
    return [
        (location_id, camera_id, detection_id, item, timestamp)
        for detection_id, (location_id, camera_id, item, timestamp) in enumerate(
            rows, 1_000
        )
    ]


def write_tables(folder, **tables):
    """Write every table to ``folder`` and return its path. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_rows(path, table_name, rows):
    """Write one Parquet file with the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(rows, SCHEMAS[table_name]), path)


def _generate_daily_spike():
    days = [4, 5, 7] + [10] * 25
    return [
        (30, 2, 1_000 + i, "bus", datetime(2025, 3, day, 8, i))
        for i, day in enumerate(days)
    ]


def _generate_resend_chain():
    events = [
        (i, datetime(2025, 3, 12, 9, i + minute_offset))
        for i in range(20)
        for minute_offset in (0, 1)
    ]
    return [
        (31, 3, 2_000 + i * 7 % 20, "x" * 5_000, timestamp) for i, timestamp in events
    ]

"""A small edge-case dataset with boundary values, ties, nulls, orphan records, hot keys and sparse ids.

All names, numbers and corrupted text are synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from scullery.schema import BOROUGHS, CRITICAL_FLAGS, GEOGRAPHY_CODES
from tests.support import TODAY, make_page, write_folder

NO_BREAK, EM_SPACE, NEXT_LINE, WIDE_SPACE, ZERO_WIDTH = map(
    chr, (0xA0, 0x2003, 0x85, 0x3000, 0x200B)
)

TIMES = [
    "2024-03-10T02:30:00",
    "2024-03-10",
    f"{NO_BREAK}2024-03-10 00:00:00.000\n",
    "2025-01-05T00:00:00.123456",
    "2025-02-01",
    "2026-08-30",
    "2026-09-01",
    "1900-01-01T00:00:00.000",
    "1900-01-01T00:00:01",
    "1582-10-10",
]
BAD_TIMES = [
    *(
        None,
        "",
        " ",
        "2024",
        "2024-02-30",
        "0000-01-01",
        "2024-1-5",
        "03/10/2024",
        "2024-03-10T24:00:00",
    ),
    *(
        "2024-03-10T10:00",
        "2024-03-10T10:00:00Z",
        "2024-03-10T10:00:00.1234567",
        "2026-09-01T00:00:01",
    ),
]
RAW_VALUES = {
    "dba": [
        None,
        None,
        " ",
        "joe's \t pizza",
        f"Straße{EM_SPACE}{NO_BREAK}café",
        f"{ZERO_WIDTH}麺屋",
        "🍜 bar",
    ],
    "boro": [
        *BOROUGHS,
        f"{WIDE_SPACE}Bronx{NEXT_LINE}",
        "BRONX",
        "Staten  Island",
        "0",
        "",
        None,
    ],
    "building": ["12a ", "", None, "7  b"] * 8 + ["9" * 51],
    "street": ["elm   row", None, f"{NO_BREAK}"],
    "zipcode": [" 01234 ", "10001\n", "1234", "10001-1234", "١٢٣٤٥", "", None, None],
    "phone": [
        "(212) 555-0100",
        "12125550100",
        "__________",
        "212555010٣",
        "2125550199",
        None,
    ],
    "cuisine_description": [" Soul   Food ", "soul food", "", None],
    "inspection_type": [
        "a / b",
        " a  /  b ",
        "a / b / c",
        "a/b",
        "a / ",
        " / b",
        " / ",
        "",
        None,
    ],
    "action": [
        "Closed  by DOHMH",
        "re-closed by dohmh",
        "re-opened by DOHMH",
        " ",
        None,
    ],
    "score": [
        "0",
        "-0",
        "12.25",
        "0.15",
        "+7",
        "1e1",
        ".5",
        "5.",
        "-1",
        "1d",
        "NaN",
        "1e999",
        "9999.95",
        "",
        None,
    ],
    "grade": [" a ", "A", "B", "c", "Z", "G", "AB", "", None],
    "grade_date": TIMES + BAD_TIMES,
    "record_date": TIMES + BAD_TIMES,
    "violation_code": [" 02g ", "02G", "10  F", "", None] * 6 + ["x" * 11],
    "violation_description": ["too\n\nwarm", "", None, 'a "quoted" \\ word'],
    "critical_flag": [
        *CRITICAL_FLAGS,
        " Not Critical ",
        "critical",
        "Not  Critical",
        None,
    ],
    "latitude": [
        "40.4",
        "41.0",
        "40.7000005",
        "4.07e1",
        " 40.71234549",
        "41.0000001",
        "0",
        "40,7",
        None,
    ],
    "longitude": ["-74.3", "-73.6", "-73.9000005", "-74", "-75", "-Infinity", None],
    **dict.fromkeys(
        GEOGRAPHY_CODES,
        ["12.0", "0", "0.0", ".0", "0.0.0", "00", "1.00", " 007\t", "", None],
    ),
}


def write_edge_case_folder(folder, seed=1):
    rng = random.Random(seed)
    restaurants = _make_restaurants(rng)
    inspections = _make_inspections(rng, restaurants)
    return write_folder(
        folder,
        raw_inspections=_with_ids(rng, "src_ord", _make_raw_rows(rng)),
        feed_pages=_make_responses(rng),
        stored_restaurants=restaurants,
        stored_inspections=_with_ids(rng, "inspection_id", inspections),
        stored_violations=_with_ids(
            rng, "violation_id", _make_violations(rng, inspections)
        ),
        stored_quarantine=_with_ids(
            rng, "quarantine_id", _make_quarantine(rng, restaurants)
        ),
        **{
            name: _with_ids(rng, "row_ord", rows)
            for name, rows in _make_staged_batches(rng).items()
        },
    )


def _with_ids(rng, column, rows):
    """Assign unique ids in random order: half dense, half sparse across a wide positive and negative range."""
    ids = [
        index if index % 2 else rng.randrange(-(2**55), 2**55) * 2
        for index in range(len(rows))
    ]
    rng.shuffle(ids)
    return [{**row, column: id_} for row, id_ in zip(rows, ids)]


def _random_values(rng, **choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _make_record(rng):
    ids = ["7"] * 25 + [
        *map(str, range(100, 140)),
        "007",
        f" 7{NO_BREAK}",
        "1" * 13,
        "7a",
        "12.0",
        "٧",
        "",
        None,
    ]
    return _random_values(
        rng, camis=ids, inspection_date=TIMES * 4 + BAD_TIMES, **RAW_VALUES
    )


def _make_raw_rows(rng):
    records = [_make_record(rng) for _ in range(240)]
    rows = []
    for days_ago in (9, 7, 3, 2, 0):
        snapshot = rng.sample(records, 200)
        snapshot += rng.choices(snapshot, k=25) + [
            {**row, "street": f" {row['street'] or ''}"} for row in snapshot[:15]
        ]
        rows += [{**row, "load_date": TODAY - timedelta(days_ago)} for row in snapshot]
    rows.append({"camis": "only rejects", "load_date": TODAY - timedelta(5)})
    points = [
        None,
        {"type": "Point", "coordinates": [-74.0, 40.7]},
        {"type": None, "coordinates": None},
    ]
    return [row | _random_values(rng, location=points) for row in rows]


def _make_responses(rng):
    def make_records(count):
        extra_fields = {
            " Extra ": ["[not nested]", "", None],
            "extra": ["1", 1, True, None],
            "CAMIS": ["other"],
            "src_ord": [5],
            "copies": ["2"],
            "a.b`c": ["x"],
            "seats": ["4", {"in": 4}, []],
            "never": [None],
            "location": [
                {"type": "Point", "coordinates": [-74, 40.712345678901234]},
                None,
            ],
        }
        records = [
            _make_record(rng) | _random_values(rng, **extra_fields)
            for _ in range(count)
        ]
        return [
            {key: value for key, value in record.items() if rng.random() < 0.8}
            for record in records
        ]

    malformed_bodies = [
        '[{"camis": "1"}',
        '[{"camis": "1"}] tail',
        "[1]",
        "[null]",
        '["{}"]',
        "{}",
        "",
        "[{'a': 1}]",
    ]
    pages = [
        make_page(offset, make_records(10), 10) for offset in (0, 0, 10, 30, 40, 50, 60)
    ]
    pages += [make_page(10, body, 10) for body in malformed_bodies]
    pages += [
        make_page(0, [], 10, http_status=500),
        make_page(50, make_records(4), 10),
        make_page(70, "oops", 10),
        make_page(60, [], 10),
    ]
    return pages


def _make_restaurants(rng):
    def jitter(centre, offsets):
        return Decimal(centre) + rng.choice(offsets) * Decimal("0.000001")

    rows = []
    for camis in range(100, 400):
        row = _random_values(
            rng,
            boro=[*BOROUGHS[:3], None],
            zipcode=["10001", "10002", "10003", None],
            cuisine_description=["Pizza"] * 4 + ["pizza", "Café", "Zakuski", None],
            phone=[None] * 100 + [f"555-{suffix}" for suffix in range(150)],
            building=[None, *map(str, range(40))],
        )
        row |= {
            "camis": str(camis),
            "street": "ELM ROW",
            "dba": rng.choice(["CAFÉ", "CAFE", "🍜", "", "BAR", None]),
        }
        spread = rng.choice(
            [range(1), range(-1500, 1500), range(-9000, 9000), range(-8000, 8001, 2000)]
        )
        row |= {
            "latitude": jitter("40.7", spread),
            "longitude": jitter("-74", spread) if camis % 17 else None,
        }
        if camis % 3 == 0:
            row |= {
                "building": "FAIR",
                "zipcode": "10001",
                "dba": f"FAIR STALL NUMBER {rng.randrange(3000)}",
            }
        rows.append(row)
    return [
        *rows,
        rows[0] | {"camis": "7"},
        rows[1] | {"camis": "7 "},
        rows[2] | {"camis": "007"},
    ]


def _make_inspections(rng, restaurants):
    ids = [row["camis"] for row in restaurants[:270]] + ["orphan"] * 5 + ["7"] * 200
    offsets = (-800, -366, -365, -10, -9, 0, 90, 91, 113, 120, 241, 391)
    dates = [None] + [date(2024, 3, 10) + timedelta(offset) for offset in offsets]
    natural_keys = {
        (
            rng.choice(ids),
            rng.choice(dates),
            rng.choice(["a", None]),
            rng.choice([None, *"bcdefghijklmnopq"]),
        ): None
        for _ in range(1500)
    }
    scores = [
        None,
        *map(
            Decimal, ["0", "0.1", "7.5", "12.3", "13", "13.1", "16", "16.1", "28", "90"]
        ),
    ]
    return [
        dict(
            zip(
                ["camis", "inspection_date", "inspection_program", "inspection_type"],
                natural_key,
            )
        )
        | _random_values(
            rng,
            action=["Closed by DOHMH", "RE-OPENED by DOHMH", "cited", None],
            score=scores,
            grade=[*"AABBCCNZ", None],
            is_closed=[True, False, False, None],
        )
        for natural_key in natural_keys
    ]


def _make_violations(rng, inspections):
    inspection_keys = [
        {column: row[column] for column in list(row)[:4]} for row in inspections[:350]
    ]
    inspection_keys += [inspection_keys[0]] * 30 + [{"camis": "nobody"}]
    codes = (
        ["02G"] * 6
        + ["02g"] * 4
        + ["04L"] * 3
        + ["É1", "Z9", *(f"R{n}" for n in range(8))]
    )
    descriptions = ["warm", "Warm", "été", None]
    flags = [True, True, False, None]
    return [
        rng.choice(inspection_keys)
        | _random_values(
            rng,
            violation_code=codes,
            violation_description=descriptions,
            is_critical=flags,
        )
        for _ in range(1600)
    ]


def _make_quarantine(rng, restaurants):
    rows = []
    for restaurant in rng.choices(restaurants, k=120):
        fields = {
            key: restaurant[key] for key in ("boro", "building", "street", "zipcode")
        }
        fields |= _random_values(
            rng,
            score=[12, 7.25, "12", None, [1]],
            is_critical=[True, False, "true", 1, None],
        )
        payload = json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.9}
        )
        rows.append(
            _random_values(
                rng,
                camis=[restaurant["camis"], "nobody", None],
                dba=[restaurant["dba"]],
                reject_reason=[
                    "invalid_camis",
                    "invalid_camis",
                    "future_inspection_date",
                ],
                raw_record=[payload] * 8
                + [payload[:-1], f"{payload} tail", f"[{payload}]", "null", "", None],
            )
        )
    return rows


def _make_staged_batches(rng):
    """Build staged batches. Batches 2 and 9 (restaurants only) are valid; the others each lack at least one table."""
    ids = ["1", "2", "3", "1 ", "", "9" * 13, None]
    times = [datetime(2024, 3, 10), datetime(2024, 3, 10, 2, 30), None]
    numbers = [
        math.nan,
        math.inf,
        -math.inf,
        None,
        0.15,
        0.25,
        -0.04,
        999.9999994,
        999.9999995,
        9999.94,
        -9999.95,
    ]
    restaurant = dict(
        camis=ids[1:],
        zipcode=["1234🍜", "123456", None],
        latitude=numbers,
        longitude=numbers,
    )
    inspection = dict(
        camis=ids,
        inspection_date=times,
        inspection_type=["b", None],
        score=numbers,
        grade_date=times,
    )
    inspection |= dict(
        grade=["A", "a", "A ", "", None], is_uninspected=[True, False, None]
    )
    violation = dict(
        camis=ids,
        violation_code=["02G", "x" * 11, None],
        critical_flag=[*CRITICAL_FLAGS, "", None],
    )
    valid_rows = [
        {"batch_no": 2, "camis": camis, "inspection_date": time}
        for camis, time in product("12", times[1:])
    ]
    return {
        "staged_restaurants": [
            _random_values(rng, batch_no=[1, 4], **restaurant) for _ in range(40)
        ]
        + [
            {"batch_no": batch, "camis": camis, "latitude": math.nan}
            for batch, camis in product([2, 9], "12")
        ],
        "staged_inspections": [
            _random_values(rng, batch_no=[1, 3], **inspection) for _ in range(80)
        ]
        + valid_rows,
        "staged_violations": [
            _random_values(rng, batch_no=[1, 2**40], **violation) for _ in range(60)
        ]
        + [row | {"violation_code": "02G"} for row in valid_rows * 2],
    }

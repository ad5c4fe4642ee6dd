"""Generate a full set of small synthetic extracts covering the edge cases each source allows.

The data includes nulls throughout, NaN and infinities, duplicates, ties, boundary values, codes that
differ only in case or whitespace, and deliberately malformed CSV fields and messages.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from delaylake.schema import FLIGHT_COLUMNS, FLIGHT_NUMBER, MEASURE_COLUMNS

_CARRIERS = ["AA", "AA", "AA", "BB", "BB", "C3"]
_AIRPORTS = ["HUB", "HUB", "HUB", "ONE", "TWO", "SIX"]
_EDGE_CASE_CODES = [
    None,
    None,
    "",
    "aa",
    "hub",
    "HUB ",
    "\xa0AA",
    "A,A",
    'A"A',
    "ｚ",
    "𝐀",
    "X" * 300,
]
_DELAYS = [-7.0, -1.0, 0.0, -0.0, 3.25, 14.0, 15.0, 15.0, 31.5, 59.0, 60.0, 180.0]
_EDGE_CASE_DELAYS = [None, None, 2000.0]
_EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "  ",
    "FL_DATE",
    "2024-01-05",
    "1/5/2024",
    "1/5/24 12:00:00 AM",
    "01/05/2024 01:02:03 pm",
    "2/30/2024 12:00:00 AM",
    "1/5/2024 0:00:00 AM",
    "1/5/2024 13:00:00 PM",
    " 1/5/2024 12:00:00 AM",
]
_EDGE_CASE_NUMBER_STRINGS = [
    None,
    "",
    " ",
    " 7 ",
    "+7.0",
    "7.000e+00",
    "-0.00",
    "N/A",
    "7,00",
    "7 min",
]
_EDGE_CASE_FIELDS = [
    {"DEP_DELAY": "17.5"},
    {"CANCELLED": False},
    {"ARR_DELAY": {"minutes": [3]}},
    {"FL_DATE": "2025-1-2"},
    {"FL_DATE": "2025-12-29T09:57:00"},
    {"FL_DATE": "2025-02-30"},
    {"FL_DATE": ""},
    {"dep_delay": 5, "SENDER": {"ORIGIN": "relay"}, "TAGS": [], "a.b": None, "": "é"},
]
_EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"{}",
    b"null",
    b"7",
    b"still alive",
    b"\x00\xff\xfe",
    b'{"ORIGIN": "\xff"}',
    b'[{"ORIGIN": "HUB"}]',
    b'{"ORIGIN": "HUB", "DEST": "',
    b'{"ORIGIN": "HUB"} and more',
    b'{"ORIGIN": null, "origin": "HUB"}',
    b'{"DEP_DELAY": "late"}',
    b' {"DEP_DELAY": 1e2}\n',
]


def write_extracts(output_dir: Path, empty: bool = False) -> str:
    """Write all seven extracts as Parquet (schema only if `empty`) and return the directory."""
    rng = random.Random(7)
    tables = {
        "history_flights": _generate_history(rng, 4000),
        "flight_export": [
            row | {"remarks": "a, b"} for row in _generate_history(rng, 200)
        ],
        "csv_flights": _generate_csv_records(
            rng, ["2018/a.csv", "2024/q1/a.csv", "2024/q1/a_v2.csv", "2022/b.csv"]
        ),
        "csv_redelivery": _generate_csv_records(rng, ["2021/a.csv", "2024/q1/a.csv"]),
        "landing_lines": _lines(rng),
        "live_messages": _generate_messages(rng),
        "realtime_flights": _generate_realtime(rng),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _sample_value(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(typical_values if rng.random() < 0.9 else edge_cases)


def _generate_flight(rng: random.Random, start_date: date, num_days: int) -> dict:
    return {
        "fl_date": _sample_value(
            rng, [start_date + timedelta(rng.randrange(num_days))], [None]
        ),
        "op_unique_carrier": _sample_value(rng, _CARRIERS, _EDGE_CASE_CODES),
        "origin": _sample_value(rng, _AIRPORTS, _EDGE_CASE_CODES),
        "dest": _sample_value(rng, _AIRPORTS, _EDGE_CASE_CODES),
        "dep_delay": _sample_value(rng, _DELAYS, _EDGE_CASE_DELAYS),
        "arr_delay": _sample_value(rng, _DELAYS, _EDGE_CASE_DELAYS),
        "cancelled": _sample_value(rng, [0.0], [1.0, 1.0, 2.0, None]),
    }


def _generate_history(rng: random.Random, count: int) -> list[dict]:
    def generate_rows(num_rows: int, **overrides) -> list[dict]:
        return [
            _generate_flight(rng, date(2023, 10, 20), 500) | overrides
            for _ in range(num_rows)
        ]

    rows = generate_rows(count)
    rows += generate_rows(60, origin=None, dest="ONE")
    rows += generate_rows(
        60, origin="STILL", dest="HUB", dep_delay=20.25, op_unique_carrier="ST"
    )
    rows += generate_rows(50, origin="FIFTY", dest="HUB") + generate_rows(
        51, origin="HUB", dest="SINK"
    )
    rows += generate_rows(
        55,
        origin="VOID",
        dest="HUB",
        op_unique_carrier="VO",
        **dict.fromkeys(MEASURE_COLUMNS),
    )
    for carrier, value in (("NA", math.nan), ("UP", math.inf), ("DN", -math.inf)):
        route = {"op_unique_carrier": carrier, "origin": carrier, "dest": "HUB"}
        rows += generate_rows(55, **route) + generate_rows(
            2, **route, **dict.fromkeys(MEASURE_COLUMNS, value)
        )
    return rows + rows[:100]


def _generate_realtime(rng: random.Random) -> list[dict]:
    start = datetime(2025, 12, 24, tzinfo=UTC)
    rows = [_generate_flight(rng, date(2025, 12, 19), 10) for _ in range(300)]
    rows += [_generate_flight(rng, date(2025, 2, 27), 8) for _ in range(40)]
    rows += [rows[0] | {"op_unique_carrier": "NA", "dep_delay": math.nan}]
    rows = [
        row | {"ingest_ts": start + timedelta(hours=12 * rng.randrange(4))}
        for row in rows
    ]
    return rows + rows[:60]


def _generate_text_fields(rng: random.Random) -> dict:
    fields = _generate_flight(rng, date(2024, 1, 1), 1)
    day = rng.choice(["1/5/2024", "1/6/2024", "12/31/2023"])
    fields["fl_date"] = _sample_value(
        rng, [f"{day} 12:00:00 AM"], _EDGE_CASE_DATE_STRINGS
    )
    fields[FLIGHT_NUMBER] = _sample_value(rng, ["1", "2"], [None, "", "01"])
    for name in MEASURE_COLUMNS:
        fields[name] = _sample_value(
            rng, ["0.00", "1.00", "7.00"], _EDGE_CASE_NUMBER_STRINGS
        )
    if fields["op_unique_carrier"] == "aa":
        fields["dep_delay"] = rng.choice(["NaN", "nan", "-Infinity"])
    return fields | {"remarks": rng.choice([None, 'said "go, now"', "back\\slash"])}


def _generate_csv_records(rng: random.Random, paths: list[str]) -> list[dict]:
    edge_case_paths = ["2017/a.csv", "20240/a.csv", "unsorted/2024/a.csv", "2024"]
    return [
        {"source_path": path, "line_no": line_no, **_generate_text_fields(rng)}
        for path in paths + edge_case_paths
        for line_no in range(2, 150 if path in paths else 12)
    ]


def _lines(rng: random.Random) -> list[dict]:
    def format_csv_field(text: str | None) -> str:
        needs_quotes = text and ("," in text or '"' in text or rng.random() < 0.1)
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text or ""

    def generate_csv_lines(columns: list[str], header: str | None = None) -> list[str]:
        header = ",".join(columns).upper() if header is None else header
        records = [_generate_text_fields(rng) for _ in range(30)]
        lines = [
            ",".join(format_csv_field(record.get(name)) for name in columns)
            for record in records
        ]
        long_line = lines[0] + ',"' + 'far, ""far"" ' * 2000 + '"'
        return [
            header,
            *lines,
            "",
            "  ",
            lines[0],
            "short,line",
            long_line,
            header.lower(),
        ]

    default_columns = [*FLIGHT_COLUMNS, "remarks"]
    files = {
        "2018/plain.csv": generate_csv_lines(default_columns),
        "2018/q1/turned.csv": generate_csv_lines(default_columns[::-1]),
        "2018/old.csv.bak": generate_csv_lines(default_columns[:3]),
        "2019/marked.csv": generate_csv_lines(
            default_columns,
            "\ufeff" + ",".join(f'"{name}"' for name in default_columns),
        ),
        "2019/trailing.csv": generate_csv_lines([*default_columns, ""]),
        "2020/LOUD.CSV": generate_csv_lines(default_columns),
        "2021/good.csv": generate_csv_lines(default_columns),
        "2021/lacking.csv": generate_csv_lines(default_columns[1:6]),
        "2022/twice.csv": generate_csv_lines([*default_columns, "origin"]),
        "2023/blank_first.csv": generate_csv_lines(default_columns, ""),
        "2023/padded.csv": generate_csv_lines(
            default_columns, ", ".join(default_columns)
        ),
        "2024/header_only.csv": [",".join(default_columns)],
        "loose.csv": generate_csv_lines(default_columns),
    }
    return [
        {"file_path": path, "line_no": len(path) + 2 * index, "line_text": text}
        for path, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    start = datetime(2025, 12, 30, 6, tzinfo=UTC)
    next_offset = {0: 2**32 - 100, 1: 0, 5: 65_500}
    messages = []
    for index in range(900):
        fields = {
            k.upper(): v
            for k, v in _generate_flight(rng, date(2025, 12, 29), 3).items()
        }
        payload = json.dumps(
            fields | _sample_value(rng, [{}], _EDGE_CASE_FIELDS), default=str
        ).encode()
        quarter_hours = index // 6 - _sample_value(rng, [0], [1, 2, 8, 9, 60])
        value = _sample_value(rng, [payload], _EDGE_CASE_MESSAGES)
        messages.append((start + timedelta(minutes=15 * quarter_hours), value))
        if rng.random() < 0.05:
            messages.append(rng.choice(messages))
    rows = [
        {
            "msg_offset": 3,
            "msg_partition": 9,
            "msg_ts": start,
            "msg_value": messages[0][1],
        }
    ]
    for timestamp, value in messages:
        partition = rng.choice(list(next_offset))
        next_offset[partition] += _sample_value(rng, [1], [2, 5])
        position = {"msg_offset": next_offset[partition], "msg_partition": partition}
        rows.append(position | {"msg_ts": timestamp, "msg_value": value})
    return rows

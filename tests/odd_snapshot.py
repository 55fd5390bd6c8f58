"""Generate a small snapshot of edge-case rows. All values, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.functions.dates import label_of_week
from larder.schemas import FACTS, PRODUCTS, STORES
from larder.sources.deliveries import REQUIRED_HEADERS

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(38, 2)

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        'say "hi"',
        "tab\there",
        "two\nlines",
        "cr\rlf\r\n",
        "#note",
    ),
    *("\\", "\\N", "\\\\t", "C:\\new\\tag", "null", "é🌿", "\uff21", "x🌿" * 400),
]
CODES = [
    "001",
    "01",
    " 001 ",
    "000",
    "0",
    "",
    "A1",
    "a1",
    "1,5",
    "🌿",
    "\uff21",
    "9" * 100,
    "9" * 120,
]
CODES += [f"{number:04d}" for number in range(10, 30)]
GOOD_SIZES = [
    "12.25 OZ",
    "2 LT",
    "145 ML",
    "500 CT",
    "0 ML",
    ".5 LT",
    "+1. LT",
    "1e3 ML",
    "3 LB",
    "12 oz",
    " ",
]
BAD_SIZES = [
    None,
    "",
    "12OZ",
    "1  LT",
    "x OZ",
    "67.7 OZ",
    "-1 LT",
    "NaN LT",
    "1e999 ML",
    "1d LT",
    "1\n LT",
]
NUMBERS = [
    "",
    "6.0",
    "-0.5",
    "3.695",
    "-2.345",
    "007",
    "+1",
    " 1",
    "1.",
    "1e2",
    "n/a",
    "2147483648",
    "9" * 40,
]
STORE_IDS = [1, 2, 3, 4, 5, 6, -7, 2**40]

# Consecutive weeks spanning a year boundary, the same weeks a year later, and one date that is not a Wednesday.
WEEKS = [
    date(2019, 12, 18) + timedelta(weeks=n) for n in (*range(12), 13, *range(52, 66))
]
WEEKS.append(date(2021, 3, 2))

BROKEN_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "<html>busy</html>",
        '{"Error": "busy"}',
    ),
    *(
        "[{MEMBERS}]",
        "{MEMBERS",
        "{MEMBERS} trailing",
        "{MEMBERS},{MEMBERS}",
        "{MEMBERS}]}",
        "{MEMBERS,}",
    ),
    *(
        "{MEMBERS, 'Note': 1}",
        '{MEMBERS, "Note": NaN}',
        '{MEMBERS, "Note": "\\x"}',
        '{MEMBERS, "Note": 01}',
    ),
    *('{"Note": "raw\ttab", MEMBERS}', '{"Tests": {"a": tru}, MEMBERS}'),
]
EXTRA_MEMBERS = [
    *(
        '"Area": "repeated"',
        '"Area": null',
        '"area": "lower"',
        '"NewCases": "12"',
        '"NewCases": 1.5',
    ),
    *(
        '"InCare": "n/a"',
        '"TotalCases": 99999999999999999999',
        '"Doses": -3',
        '"\\u0041rea": "A-\\u00e9"',
    ),
    *(
        '"Tests": {"Lab": 1, "Lab": "s\\"x"}',
        '"Wards": [1, "two", null]',
        '"Provisional": true',
    ),
    *(
        '"Note": "true"',
        '"Note": "{\\"a\\": 1}"',
        '"Note": ""',
        '"Note": "a,\\r\\n\\"b\\\\"',
        '"Empty": null',
    ),
    *(
        '"": 1',
        '"a.b `c`": 2',
        '"fetch_id": "x"',
        '"Day": 3',
        '"PositiveRate": "low"',
        '"Big": 1e2',
    ),
]
EDGE_CASE_TIMESTAMPS = [
    "31/04/2021 10:00",
    "4/5/2021 24:00",
    "4/5/21 9:05",
    "04/05/2021",
    "4/5/2021 9:05\n",
    None,
    5,
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    products = _generate_products(rng)
    stores = _generate_stores(rng)
    dump_schema = {"line_id": LONG, "dumped_at": TIME, "line": TEXT}
    store_types = [LONG, *[TEXT] * 5, INT, LONG, pa.decimal128(18, 5)]
    fact_types = [TEXT, LONG, TEXT, *[INT] * 3, *[MONEY] * 3, *[INT] * 3, pa.date32()]
    line_schema = {"file_id": LONG, "line_no": LONG, "arrived_at": TIME, "line": TEXT}
    request_schema = {
        "request_id": LONG,
        "job_name": TEXT,
        "ds": pa.date32(),
        "requested_at": TIME,
    }
    tables = {
        "source_products": (dict.fromkeys(PRODUCTS.names, TEXT), products),
        "source_stores": (dict(zip(STORES.names, store_types)), stores),
        "product_dump_lines": (
            dump_schema,
            _generate_dumps(rng, products, BAD_SIZES, [5]),
        ),
        "store_dump_lines": (
            dump_schema,
            _generate_dumps(rng, stores, NUMBERS, [0, 6, 7, 8]),
        ),
        "transaction_lines": (line_schema, _generate_deliveries(rng)),
        "fact_history": (dict(zip(FACTS.names, fact_types)), _generate_facts(rng)),
        "report_documents": (
            {"fetch_id": LONG, "fetched_at": TIME, "body": TEXT},
            _generate_documents(rng),
        ),
        "run_requests": (request_schema, _generate_requests(rng)),
    }
    for name, (schema, rows) in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        rng.shuffle(rows)
        for part in range(2):
            records = [dict(zip(schema, row, strict=True)) for row in rows[part::2]]
            pq.write_table(
                pa.Table.from_pylist(records, pa.schema(schema)),
                table_dir / f"part-{part}.parquet",
            )


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_products(rng: random.Random) -> list:
    rows = [
        (
            upc,
            (
                TEXTS[index % len(TEXTS)]
                if index % 2
                else rng.choice(["TEA", " tea ", "TÉA", "téa", "SOAP"])
            ),
            _maybe_inject_edge_case(
                rng, rng.choice(["HOUSE", "house", "OTHER"]), TEXTS
            ),
            _maybe_inject_edge_case(rng, "DRINKS", [None, "", "🌿", "\uff21"], 0.4),
            _maybe_inject_edge_case(rng, rng.choice(["HOT", "COLD"]), [None, ""], 0.2),
            rng.choice(GOOD_SIZES[: 3 if index % 3 else None]),
        )
        for index, upc in enumerate([None, None, *CODES[:-2], *CODES[:12]])
    ]
    return rows + rows[:5]


def _generate_stores(rng: random.Random) -> list:
    rows = [
        (
            store_id,
            *rng.sample(TEXTS, 2),
            rng.choice(["QA", "QB", "🌿QC", "", None]),
            rng.choice(["00700", *TEXTS]),
            rng.choice(["LOW", "LOW", "", None]),
            rng.choice([None, 0, 120]),
            _maybe_inject_edge_case(
                rng, rng.randint(100, 900), [None, 0, -5, 2**31], 0.3
            ),
            rng.choice(
                [
                    None,
                    Decimal("0"),
                    Decimal("-1.005"),
                    Decimal("2.675"),
                    Decimal("99.99999"),
                ]
            ),
        )
        for store_id in [None, 99, *STORE_IDS[1:], *STORE_IDS[1:4]]
    ]
    return rows + rows[:3]


def _generate_dumps(
    rng: random.Random, source_rows: list, bad_values: list, column_indices: list[int]
) -> list:
    """Generate six hourly dumps spanning the daylight saving time gap; every second dump has invalid values."""

    def encode(value) -> str:
        escapes = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
        return (
            "\\N"
            if value is None
            else "".join(escapes.get(char, char) for char in str(value))
        )

    lines = []
    for hour in range(6):
        for row in rng.sample(source_rows, len(source_rows) * 4 // 5):
            fields = [encode(value) for value in row]
            fields[2] = _maybe_inject_edge_case(
                rng, fields[2], ["\\q\\", "\\\\\\n", "\\Nx", "\\N", ""]
            )
            if hour % 2:
                for index in column_indices:
                    fields[index] = encode(
                        _maybe_inject_edge_case(rng, row[index], bad_values, 0.4)
                    )
                fields = _maybe_inject_edge_case(rng, fields, [fields[:3], [""]])
            fields = _maybe_inject_edge_case(rng, fields, [[*fields, "extra"]])
            lines.append(
                (len(lines), datetime(2021, 3, 14, hour, 30), "\t".join(fields))
            )
    return lines


def _generate_deliveries(rng: random.Random) -> list:
    columns = list(REQUIRED_HEADERS)
    headers = [
        columns,
        columns[::-1],
        [*columns, "", ""],
        ["NOTE", *columns, "UPC"],
        columns[1:],
        ["upc", "UNITS "],
    ]
    week_labels = ["10-Feb-21", "03-Mar-21", "03-Mar-21", "26-May-21", "02-Jun-21"]
    edge_case_labels = [
        "3-Mar-21",
        "03-MAR-21",
        "02-Mar-21",
        "31-Feb-21",
        "2021-03-03",
        "",
        '"03-Mar"-21',
    ]

    def generate_record(header: list[str]) -> str:
        fields = {
            name: _maybe_inject_edge_case(
                rng, str(rng.randint(1, 3)), [*NUMBERS, '"1,056.35"'], 0.05
            )
            for name in columns
        }
        fields["WEEK_END_DATE"] = _maybe_inject_edge_case(
            rng, rng.choice(week_labels), edge_case_labels, 0.2
        )
        fields["UPC"] = _maybe_inject_edge_case(
            rng,
            f'"{rng.choice(CODES[:15])}"',
            ["001", '12" PIE', '"a""b"', '"open'],
            0.3,
        )
        values = [fields.get(name, '"x, ""y"""') for name in header]
        return ",".join(
            _maybe_inject_edge_case(
                rng, values, [values[:5], [*values, "more"], header, [""], [" "]]
            )
        )

    files = [
        ["", ",".join(header), *(generate_record(header) for _ in range(80))]
        for header in headers
    ]
    files += [
        ["again", files[0][1], *files[0][:1:-1]],
        files[0],
        [*files[0], files[0][-1]],
    ]
    files += [["title only"], files[0][:2], files[1][:2]]
    load_time = datetime(2021, 3, 4)
    arrival_times = [
        load_time,
        load_time - timedelta(microseconds=1),
        load_time + timedelta(days=7),
        load_time + timedelta(hours=167),
    ]
    return [
        (file_id, line_no, arrival_times[file_id % len(arrival_times)], line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_facts(rng: random.Random) -> list:
    def generate_amount(default: Decimal) -> Decimal | None:
        edge_cases = [
            None,
            Decimal(0),
            Decimal("-1.50"),
            Decimal("99999999.99"),
            Decimal("100000000.00"),
        ]
        return _maybe_inject_edge_case(rng, default, edge_cases, 0.03)

    rows = []
    for _ in range(3000):
        week = rng.choice(WEEKS)
        price = Decimal(rng.choice([199, 199, 249, 300])) / 100
        store_id = _maybe_inject_edge_case(
            rng, rng.choice(STORE_IDS[: 5 if week.day % 3 else None]), [None], 0.02
        )
        upc = _maybe_inject_edge_case(rng, rng.choice([*CODES, None]), CODES[:1], 0.33)
        units = _maybe_inject_edge_case(
            rng, rng.randint(1, 9), [None, 0, -4, 500, 2**31 - 1], 0.05
        )
        counts = [
            _maybe_inject_edge_case(rng, rng.randint(0, 4), [None, -1])
            for _ in range(2)
        ]
        amounts = [
            generate_amount(price * rng.randint(1, 3)),
            generate_amount(price),
            generate_amount(price),
        ]
        flags = [
            _maybe_inject_edge_case(rng, 0, [1, 1, 1, 1, 2, None], 0.15)
            for _ in range(3)
        ]
        rows.append(
            (label_of_week(week), store_id, upc, units, *counts, *amounts, *flags, week)
        )
    empty_week = date(2020, 7, 1)
    return [
        *rows,
        *rows[:40],
        *[rows[0]] * 200,
        (label_of_week(empty_week), *[None] * 11, empty_week),
    ]


def _generate_documents(rng: random.Random) -> list:
    def generate_json_members() -> str:
        day = rng.choice([1, 2, 3, 4, 4, 5, 7, 15])
        hour = rng.choice([9, 23])
        timestamp = rng.choice(
            [f"{day}/5/2021 {hour}:5", f"{day:02d}/05/2021 {hour:02d}:05"]
        )
        counts = {
            key: _maybe_inject_edge_case(rng, rng.randint(-1, 3), [None])
            for key in ("TotalCases", "NewCases", "InCare")
        }
        area = rng.choice(["A-ALL", "A-ALL", "007", "a-all", "", " é,\n"])
        report = {
            "UpdateDate": _maybe_inject_edge_case(rng, timestamp, EDGE_CASE_TIMESTAMPS),
            "Area": area,
            **counts,
        }
        return json.dumps(report, indent=rng.choice([None, 2]))[1:-1]

    bodies = [f" {{{generate_json_members()}}}\n" for _ in range(60)]
    bodies += [f"{{{generate_json_members()}, {extra}}}" for extra in EXTRA_MEMBERS * 4]
    bodies += [
        body and body.replace("MEMBERS", generate_json_members())
        for body in BROKEN_BODIES * 2
    ]
    bodies += [
        json.dumps({"UpdateDate": f"10/10/{year} 0:00", "Area": year})
        for year in ("0021", "1582", "9999")
    ]
    start = datetime(2021, 5, 1)
    return [
        (fetch_id, start + timedelta(hours=3 * rng.randint(0, 60)), body)
        for fetch_id, body in enumerate(bodies + bodies[:20])
    ]


def _generate_requests(rng: random.Random) -> list:
    dates = [
        rng.choice(WEEKS[::3]) + timedelta(days=rng.choice([1, 1, 1, 3]))
        for _ in range(30)
    ]
    jobs = ["mart", "mart", "mart", "fact", "Mart"]
    return [
        (request_id, rng.choice(jobs), day, datetime(2021, 6, 1))
        for request_id, day in enumerate(dates)
    ]

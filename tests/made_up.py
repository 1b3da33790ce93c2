"""A small, awkward data folder. Every value in it is made up for the tests, the damaged ones too.

A third of the rows share one peer group, one importer and one message subject, and the rest mix
list prices, two price tiers, lone rows, repeats, NULLs and text that only looks like a number.
"""

from __future__ import annotations

import csv
import datetime
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dutylens.sources.tables import CSV_HEADERS, DECLARATION_FIELDS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FIELDS = [
    (name, _ID if name in ("declaration_id", "importer_id", "seller_id") else _TEXT)
    for name in DECLARATION_FIELDS
]
SCHEMAS = {
    "declarations": pa.schema([("row_id", _ID), *_FIELDS]),
    "declaration_feed": pa.schema(
        [("message_id", _ID), ("change_type", _TEXT), ("revision", pa.int32())]
        + [("filed_at", _TIME), ("received_at", _TIME), *_FIELDS]
    ),
    "declaration_files": pa.schema(
        [
            ("file_id", _ID),
            ("file_name", _TEXT),
            ("received_at", _TIME),
            ("content", _TEXT),
        ]
    ),
    "inspections": pa.schema(
        [("inspection_id", _ID), ("declaration_id", _ID), ("inspected_at", _TIME)]
        + [("check_type", _TEXT), ("ground_truth", pa.int32())]
    ),
    "tariff_codes": pa.schema(
        [
            ("product_code", _TEXT),
            ("description", _TEXT),
            ("general_rate", pa.float64()),
        ]
    ),
    "customs_offices": pa.schema(
        [("office_id", _TEXT), ("office_name", _TEXT), ("district", _TEXT)]
    ),
}

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\ttab",
    "#no comment",
    "null",
    "it's ${x}",
    "Zoë 東京 \U0001f4e6",
    "long " * 5000,
]
_INVALID_NUMBERS = [
    None,
    "",
    "abc",
    "12d",
    "NaN",
    "inf",
    "1e999",
    "1,250.50",
    "１２０",
    "0x1F",
    "7\n",
    "\t7",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-3",
    " 12.5 ",
    "+12.5",
    "0012.5",
    "1.25E+01",
    ".5",
    "12.",
    "1e9",
]
_EDGE_CASE_DATES = [
    None,
    "pending",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    " 2024-01-05",
]
_EDGE_CASE_PRODUCTS = [
    None,
    "",
    " ",
    "10121",
    "010121.0",
    "0101.21",
    "0",
    "ALL",
    "UNKNOWN",
    "it's",
    "1234567",
]
_EDGE_CASE_ORIGINS = [None, "", "kr", " KR", "NA", "Ａ", "\U0001f4e6"]
_START = datetime.datetime(2025, 1, 1)


def _generate_declaration_fields(rng: random.Random) -> dict:
    scenario = rng.random()
    mass = rng.choice(
        [round(rng.uniform(1, 400), 1), 10, 20, 20 + rng.randrange(40) * 1e-8]
    )
    if scenario < 0.36:
        product = "010121"
        origin = "KR"
        unit_price = rng.lognormvariate(3, 0.3)
    elif scenario < 0.44:
        product = "010129"
        origin = "US"
        unit_price = 8
        mass = rng.choice([1, 2, 4])
    elif scenario < 0.54:
        product = "020130"
        origin = "CN"
        unit_price = rng.choice([5, 60]) * rng.uniform(0.9, 1.1)
    elif scenario < 0.85:
        product = f"0{rng.randint(1, 4)}0{rng.randint(1, 3)}10"
        origin = rng.choice(["KR", "NA", "DE"])
        unit_price = rng.lognormvariate(int(product[1]), 0.4)
    else:
        product = rng.choice(_EDGE_CASE_PRODUCTS)
        origin = rng.choice(_EDGE_CASE_ORIGINS)
        unit_price = rng.lognormvariate(3, 1)
    price = f"{mass * unit_price * rng.choice([1] * 20 + [0.25, 4]):.2f}"

    def maybe_corrupt(value: str) -> str | None:
        return (
            rng.choice(_INVALID_NUMBERS + _EDGE_CASE_NUMBERS)
            if rng.random() < 0.08
            else value
        )

    day = datetime.date(2024, 2, 20) + datetime.timedelta(rng.randrange(200))
    trader_id = rng.randrange(60)
    return {name: rng.choice(["A", "B", None]) for name in DECLARATION_FIELDS} | {
        "decl_date": rng.choice(
            [str(day)] * 8 + [f"{day}T23:59:59Z", rng.choice(_EDGE_CASE_DATES)]
        ),
        "office_id": rng.choice(["011"] * 5 + ["012", "11", "ALL", "UNKNOWN", None]),
        "transport_mode": rng.choice(["SEA", "SEA", "sea", "AIR", None]),
        "product_code": product,
        "origin": origin,
        "tax_rate": maybe_corrupt(rng.choice(["0", "8.0", "8.0", "13"])),
        "net_mass": maybe_corrupt(str(mass)),
        "item_price": maybe_corrupt(price),
        "importer_id": rng.choice([2**62] * 5 + [trader_id] * 9 + [None]),
        "seller_id": rng.choice([trader_id] * 5 + [trader_id + 1] * 5 + [-1, None]),
        "goods_description": rng.choice([*EDGE_CASE_TEXTS, None]),
    }


def _generate_declarations(rng: random.Random) -> list[dict]:
    rows = [
        _generate_declaration_fields(rng)
        | {"declaration_id": rng.choice([i] * 18 + [7, None])}
        for i in range(560)
    ]
    rows += rng.choices(rows, k=20) + [rows[0]] * 20
    ids = rng.sample(range(-1000, 1000), len(rows))
    return [
        row | {"row_id": row_id + (2**60 if row_id % 3 else 0)}
        for row, row_id in zip(rows, ids)
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(5000), 260):
        received_at = _START + datetime.timedelta(hours=12 * rng.randrange(120))
        delay = datetime.timedelta(hours=rng.choice([0, 1, -2, 72, 73, 200]))
        envelope = {
            "message_id": message_id,
            "declaration_id": rng.choice(
                [7, rng.randrange(500, 560), rng.randrange(560, 640)]
            ),
            "change_type": rng.choice(
                ["new"] * 6 + ["amend", "amend", "cancel", "Cancel"]
            ),
            "revision": rng.randint(1, 3),
            "received_at": received_at,
            "filed_at": rng.choice([received_at - delay] * 9 + [None]),
        }
        messages.append(_generate_declaration_fields(rng) | envelope)
    messages += rng.choices(messages, k=30)
    rng.shuffle(messages)
    return messages


def _generate_inspections(rng: random.Random, feed: list[dict]) -> list[dict]:
    inspections = [
        {"declaration_id": rng.randrange(700), "inspected_at": None} for _ in range(350)
    ]
    for message in rng.sample(feed, 90):
        delay = datetime.timedelta(days=rng.choice([-1, 0, 3, 14, 15]))
        inspected_at = (message["filed_at"] or _START) + delay
        inspections.append(
            {"declaration_id": message["declaration_id"], "inspected_at": inspected_at}
        )
    inspections = [
        inspection
        | {"inspection_id": i, "ground_truth": rng.choice([0, 0, 0, 1, 1, None, 2])}
        for i, inspection in enumerate(inspections)
    ]
    inspections += rng.choices(inspections, k=25)
    rng.shuffle(inspections)
    return inspections


def to_csv_text(rows: list[dict], headers: list[str], **dialect: object) -> str:
    """Serialize declarations to CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers)
    writer.writerows(
        [row.get(CSV_HEADERS.get(header, header)) for header in headers] for row in rows
    )
    return buffer.getvalue()


def _generate_files(rng: random.Random) -> list[dict]:
    def generate_csv(**dialect: object) -> str:
        rows = [
            _generate_declaration_fields(rng)
            | {"declaration_id": rng.choice([None, "007", 8])}
            for _ in range(30)
        ]
        return to_csv_text(rows, rng.sample([*CSV_HEADERS, "Remarks"], 20), **dialect)

    header = "Declaration ID,HS6 Code,Country of Origin,Net Mass,Item Price"
    contents = [
        generate_csv(),
        "\ufeff\n\r\n" + generate_csv(quoting=csv.QUOTE_ALL),
        generate_csv().rstrip(),
        f'{header},Net Mass\n1,010121,NA,2,3,99\n\n\n2,010121\n3,a,b,1,1,1,too many\n""\n \n4,"",KR,5,6',
        header,
        f"{header}\r\n",
        "Declaration ID,hs6 code,Country of Origin, Net Mass,Item Price\n1,2,3,4,5\n",
        "\n\n",
        "",
        None,
    ]
    files = [
        {"file_name": f"upload{i % 8}.csv", "content": text}
        for i, text in enumerate(contents)
    ]
    files += [files[0], files[0], files[3], files[-1], files[-1] | {"content": ""}]
    ids = rng.sample(range(100), len(files))
    return [
        file | {"file_id": file_id, "received_at": _START}
        for file, file_id in zip(files, ids)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    rates = {"010121": 5.0, "020130": float("nan"), "010110": None, "000000": 1.0}
    return {
        "declarations": _generate_declarations(rng),
        "declaration_feed": feed,
        "declaration_files": _generate_files(rng),
        "inspections": _generate_inspections(rng, feed),
        "tariff_codes": [
            {"product_code": code, "description": f"goods {code}", "general_rate": rate}
            for code, rate in rates.items()
        ],
        "customs_offices": [
            {"office_id": office_id, "office_name": "Harbour", "district": "North"}
            for office_id in ("011", "012")
        ],
    }


def append_parquet_files(
    data_dir: Path, tables: dict[str, list[dict]], part: int = 0
) -> str:
    """Append one Parquet file to each table in ``data_dir``; tables missing from ``tables`` get an empty file."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_dir / f"part-{part}.parquet",
        )
    return str(data_dir)

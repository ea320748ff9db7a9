"""Small raw tables for tests. All values are synthetic, and much of the text is deliberately malformed."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from retail_lake.plans.tables import Tables
from retail_lake.schemas import LOAD_SEQ, SOURCE_COLUMNS, SOURCES, UNORDERED_SOURCES

LANDING_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        *((name, pa.string()) for name in ("dataset", "file_name", "content")),
    ]
)

CITIES = [
    *(
        "são paulo",
        "São Paulo",
        "SÃO  PAULO\t",
        " são paulo",
        "sao paulo",
        "sa\u0303o paulo",
        "são palo",
    ),
    *("d'oeste", "mogi-guacu", "\u2003rio\xa0novo", " ", None),
]
STATES = ["sp", " SP ", "RJ", "rj\r\n", "MG", "zz", "", None]
ZIPS = [
    "01037",
    " 01037",
    "1037",
    "20000",
    "30000",
    "40000",
    "50000",
    "60000",
    "99999",
    "\t",
    None,
]
CATEGORIES = [
    "casa",
    " casa ",
    "Casa",
    "livros",
    "jogos",
    "flores",
    "vazio",
    "sem_categoria",
    " ",
    None,
]
EDGE_CASE_NUMBERS = [
    *("0", "-0.5", "-3", "58.9", "58.90", " +7. ", ".5e1"),
    *("1e999", "1,5", "1d", "0x1p3", "nan", "inf", "", None),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2022-09-11 00:30:00",
        "2022-09-11",
        "2023-04-01T23:30:00.5-03:00",
        "2023-12-31T23:59Z",
        " 2023/2/3\n",
    ),
    *(
        "02/10/2023",
        "13/10/2023",
        "20240229",
        "20230229",
        "1999-12-31",
        "2026-01-01",
        "2025-12-31 23:59:59",
    ),
    *("2023-05-05 24:00:00", "0000-00-00 00:00:00", "pending", " ", None),
]
FALLBACK_FORMAT_TIMESTAMPS = [
    *(
        "05/03/2024 10:30",
        "13/03/2024 1:30:59",
        " 2024/3/5 23:59\t",
        "5 mAr 2024",
        "29 Feb 2024 0:00",
    ),
    *(
        "29 Feb 2023",
        "5 March 2024",
        "5 Xyz 2024",
        "1/2/2024 24:00",
        "1/2/2024 10:5",
        "1/2/2026 10:30",
        "1/2/24 10:30",
    ),
]
MALFORMED_FILES = [
    *(
        (1, "Sellers", "seller_id\ns15"),
        (2, "sellers", ""),
        (3, "sellers", "s15,1,rio,rj\n"),
    ),
    *(
        (4, "sellers", 'seller_id,seller_city\ns15,"cut ""off""\n'),
        (5, "sellers", "seller_id\ns15\ns16,\n"),
    ),
    (
        8,
        "sellers",
        '\ufeff"seller_id",,note,note\r\ns17,a,"b ""c"""d"e,f\n\ns18,5" pipe,"x\ny"\n',
    ),
    (9, "orders", "order_id,unused"),
]
WORDS = [
    "bom",
    "BOM",
    "ruim!",
    "ótimo",
    "o\u0301timo",
    '"rápido"',
    "a,b",
    "c:\\d",
    "📦",
    "x2y",
    "\r\n",
    "\n\n",
    "NA",
]


def make_raw_arrow_table(
    source: str, rows: Iterable[Sequence], load_order: Iterable[int] | None = None
) -> pa.Table:
    """Build a raw Arrow table, padding short rows with nulls. The load order defaults to the row order."""
    rows = [dict(zip(SOURCE_COLUMNS[source], row)) for row in rows]
    table = pa.Table.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in SOURCE_COLUMNS[source]])
    )
    if source in UNORDERED_SOURCES:
        return table
    return table.add_column(
        0, LOAD_SEQ, pa.array(load_order or range(7, 7 + 3 * len(rows), 3), pa.int64())
    )


def make_landing_arrow_table(files: Iterable[tuple[int, str, str]]) -> pa.Table:
    """Build an Arrow table of landing files from ``(file_id, dataset, content)`` tuples."""
    rows = [
        dict(
            zip(
                LANDING_ARROW_SCHEMA.names,
                (file_id, dataset, f"{dataset}_{file_id}.csv", text),
            )
        )
        for file_id, dataset, text in files
    ]
    return pa.Table.from_pylist(rows, LANDING_ARROW_SCHEMA)


def landing_files(spark: SparkSession, *files: tuple[int, str, str]) -> DataFrame:
    return spark.createDataFrame(make_landing_arrow_table(files))


def make_tables(spark: SparkSession, **rows: Iterable[Sequence]) -> Tables:
    """Build ``Tables`` from raw rows keyed by source. Omitted sources are empty."""
    return Tables(
        lambda source: spark.createDataFrame(
            make_raw_arrow_table(source, rows.get(source, ()))
        )
    )


def csv_text(header: Sequence[str], rows: Iterable[Sequence], **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def make_landing_file(
    file_id: int, source: str, *rows: Sequence
) -> tuple[int, str, str]:
    return file_id, source, csv_text(SOURCE_COLUMNS[source], rows)


def write_snapshot(output_dir: Path, rows: Mapping[str, list]) -> str:
    """Write a Parquet snapshot, reversing the raw rows so that nothing can rely on storage order."""
    for source in SOURCES:
        pq.write_table(
            make_raw_arrow_table(source, rows.get(source, ()))[::-1],
            output_dir / f"raw_{source}.parquet",
        )
    for feed in ("landing_files", "partner_files"):
        pq.write_table(
            make_landing_arrow_table(rows.get(feed, ())), output_dir / f"{feed}.parquet"
        )
    return str(output_dir)


def write_csv_sources(output_dir: Path, rows: Mapping[str, list]) -> str:
    output_dir.mkdir(exist_ok=True)
    for source in rows.keys() & SOURCES:
        (output_dir / f"shop_{source}_export.csv").write_bytes(
            csv_text(SOURCE_COLUMNS[source], rows[source]).encode()
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate a small marketplace dataset with nulls, duplicates, ties and malformed text.

    Each id column is skewed, with one hot key in about a third of the rows.
    """
    rng = random.Random(seed)

    def random_id(prefix: str, cardinality: int) -> str | None:
        dirty_id = rng.choice([None, "", " ", f" {prefix}1", f"{prefix.upper()}1"])
        return rng.choices(
            [f"{prefix}0", f"{prefix}{rng.randrange(cardinality)}", dirty_id],
            [33, 60, 7],
        )[0]

    def random_number(*typical_values: str) -> str | None:
        return rng.choice(typical_values if rng.random() < 0.8 else EDGE_CASE_NUMBERS)

    def random_timestamp(
        start: datetime = datetime(2024, 1, 1), days: int = 200
    ) -> str | None:
        timestamp = start + timedelta(hours=6 * rng.randrange(4 * days))
        return (
            str(timestamp) if rng.random() < 0.8 else rng.choice(EDGE_CASE_TIMESTAMPS)
        )

    def random_address() -> list:
        return [rng.choice(values) for values in (ZIPS, CITIES, STATES)]

    def random_comment() -> str | None:
        return rng.choice([None, " ".join(rng.choices(WORDS, k=rng.randrange(6)))])

    def make_order() -> tuple:
        start = datetime(2024, 1, 1) + timedelta(days=rng.randrange(190))
        status = rng.choice(
            ["delivered", " Delivered", "CANCELED", "canceled", "shipped", " ", None]
        )
        return (
            random_id("o", 150),
            random_id("c", 90),
            status,
            *(random_timestamp(start + timedelta(2 * n), 4) for n in range(5)),
        )

    def make_order_item() -> tuple:
        amounts = random_number(
            "10", "10.00", "20", "50", "2", "500.005"
        ), random_number("1", "2.5")
        return (
            random_id("o", 170),
            random_number("1", "2"),
            random_id("p", 50),
            random_id("s", 16),
            random_timestamp(),
            *amounts,
        )

    def make_payment() -> tuple:
        payment_type = rng.choice(["card", " CARD", "voucher", "", None])
        return (
            random_id("o", 190),
            random_number("1"),
            payment_type,
            random_number("3"),
            random_number("11", "21"),
        )

    def make_review() -> tuple:
        return (
            random_id("r", 200),
            random_id("o", 160),
            random_number(*"123456"),
            random_comment(),
            random_comment(),
            random_timestamp(),
            random_timestamp(days=1),
        )

    def make_geolocation() -> tuple:
        zip_code, city, state = random_address()
        lat = random_number("-20.1", "-20.2", "-20.4", "-21")
        lng = random_number("-45", "-45.25")
        return zip_code, "400" if zip_code == "60000" else lat, lng, city, state

    factories = {
        "customers": (
            lambda: (random_id("c", 80), random_id("u", 30), *random_address()),
            300,
        ),
        "sellers": (lambda: (random_id("s", 14), *random_address()), 50),
        "orders": (make_order, 500),
        "order_items": (make_order_item, 900),
        "payments": (make_payment, 250),
        "reviews": (make_review, 400),
        "products": (
            lambda: (
                random_id("p", 45),
                rng.choice(CATEGORIES),
                *(random_number("5", "40") for _ in range(7)),
            ),
            150,
        ),
        "geolocation": (make_geolocation, 120),
    }
    rows = {
        source: [make_row() for _ in range(count)]
        for source, (make_row, count) in factories.items()
    }
    for source_rows in rows.values():
        source_rows += rng.choices(source_rows[:10], k=len(source_rows) // 4)
    rows["category_translation"] = [
        *(
            ("casa", "home"),
            ("casa", "house"),
            ("casa", "home"),
            (" livros", "books\xa0"),
            ("jogos", "games"),
        ),
        *(
            ("vazio", "empty"),
            ("vazio", " "),
            (None, "nothing"),
            ("Casa", "books"),
            ("nunca", "never"),
        ),
    ]

    rows["landing_files"] = [
        (5, "coupons", "code\nX\n"),
        (6, "Orders", "order_id\no1"),
        (7, "sellers", "seller_id"),
    ]
    short_file = "order_id,customer_id,note\no900,c1,first\no901\n"
    rows["landing_files"] += [
        (8, "orders", short_file),
        (9, "orders", short_file),
        (10, "payments", ""),
    ]
    rows["landing_files"].append(make_landing_file(11, "payments", ("o1", "1", "card")))
    for file_id in range(-20, 0):
        source = ("customers", "orders", "order_items", "payments", "reviews")[
            file_id % 5
        ]
        records = [factories[source][0]() for _ in range(30)] + rows[source][:3]
        column_order = rng.sample(range(len(records[0])), len(records[0]))
        header, *reordered_rows = (
            [row[index] for index in column_order]
            for row in (SOURCE_COLUMNS[source], *records)
        )
        text = csv_text(
            header,
            reordered_rows,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        rows["landing_files"].append(
            (file_id * 2**40, source, rng.choice(["", "\ufeff"]) + text)
        )

    late_arriving_rows = {
        "sellers": [("s14", "20000", "rio", "rj"), ("s15",), ("s14", "other")],
        "products": [("p45", "flores", "7"), ("p46", "casa")],
        "orders": [
            (f"o15{n}", "c85", "created", *FALLBACK_FORMAT_TIMESTAMPS[n::3])
            for n in range(3)
        ],
        "category_translation": [
            ("flores", "flowers"),
            ("casa", "house"),
            ("jogos", None),
            ("vazio", "void"),
        ],
    }
    rows["partner_files"] = list(MALFORMED_FILES)
    for file_id, source in enumerate(SOURCES * 2, 20):
        extra_columns = rng.sample(
            [
                "note",
                "Note",
                "batch no.",
                "load_seq",
                "cantidad",
                SOURCE_COLUMNS[source][0].upper(),
            ],
            4,
        )
        records = rng.choices(
            rows[source][:3] + late_arriving_rows.get(source, []), k=12
        )
        records += [factories[source][0]() for _ in range(8 * (source in factories))]
        extended_rows = (
            [*rng.choices(["x", " y ", "NA"], k=len(extra_columns)), *record]
            for record in records
        )
        rows["partner_files"].append(
            (
                file_id,
                source,
                csv_text([*extra_columns, *SOURCE_COLUMNS[source]], extended_rows),
            )
        )
    return rows

"""Small test tables of edge-case values. All names, emails and malformed strings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schemas import (
    BIGINT,
    BOOLEAN,
    DELIVERIES,
    DELIVERY,
    DOUBLE,
    SALES_COLUMNS,
    TABLES,
    TEXT,
    schema_of,
)

STORE_METRICS_SCHEMA = schema_of(
    visitors=BIGINT,
    revenue=DOUBLE,
    receipts=BIGINT,
    **dict.fromkeys(
        [
            "ad_spend",
            "staff_hours",
            "temperature",
            "return_rate",
            "meter_reading",
            "tax_rate",
        ],
        DOUBLE,
    ),
    **dict.fromkeys(["promo", "audited"], BOOLEAN),
    **dict.fromkeys(["store_code", "store_format", "business_day", "remark"], TEXT),
)
CORRECTIONS_SCHEMA = schema_of(correction_seq=BIGINT, id=BIGINT, **SALES_COLUMNS)
SCHEMAS = {
    **TABLES,
    DELIVERIES: DELIVERY,
    "store_metrics": STORE_METRICS_SCHEMA,
    "staging_corrections": CORRECTIONS_SCHEMA,
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "カ",
    "\U0001f6d2",
    "Ａ",
    'x,"y"\nz',
    "w" * 1200,
]
NAMES = [*EDGE_CASE_STRINGS, *(f"name {number}" for number in range(25))]
EMAILS = [*EDGE_CASE_STRINGS, *(f"buyer{number}@shop.example" for number in range(120))]
VALID_DATES = [
    *(
        "2024-03-05",
        "2024-3-5",
        "2024/3/5",
        "3/5/2024",
        "03/05/2024",
        "20240305",
        " 2023-12-31 ",
        "2024-02-29T10:00",
    ),
    *(
        "2023-01-01 08:00:00",
        "2024-12-31 x\ny",
        "2025-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "0012/3/4",
    ),
]
INVALID_DATES = [
    *(
        "",
        "unknown",
        "2023-02-29",
        "27/03/2024",
        "5 Mar 2024",
        "05.03.2024",
        "2024-03-05t1",
        "0000-01-01",
    ),
    *("2024-03-05\n", "2024-13-01", "2024-00-10"),
    *(
        "\t2024-03-05",
        "2024-003-05",
        "24-03-05",
        "+2024-03-05",
        "2024035",
        "２024-03-05",
        "2024-03",
        "T2024-03-05",
    ),
]
EDGE_CASE_DATE_KEYS = [
    0,
    -20240101,
    20230229,
    20241301,
    19700101,
    15821010,
    9991231,
    99991231,
    120240101,
    20221231,
    20250101,
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "0.05",
        "-12",
        "12",
        "19.99",
        "39.98",
        "-0.03",
        "1234567.5",
    )
]
LARGE_INT = 2**40


def write_empty_tables(output_dir: Path) -> None:
    """Write an empty Parquet file for every table."""
    for table_name in SCHEMAS:
        write_table(output_dir, table_name, [])


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write up to a few hundred rows per table. Sampled columns have nulls and a hot value in about a third of rows."""
    rng = random.Random(seed)

    def sample_values(choices: Sequence, count: int, null_weight: float = 0.08) -> list:
        hot_value = rng.choice(choices)
        return [
            rng.choices(
                [None, hot_value, rng.choice(choices)], [null_weight, 1 / 3, 2 / 3]
            )[0]
            for _ in range(count)
        ]

    def sample_columns(count: int, *column_choices: Sequence) -> list[list]:
        return [sample_values(choices, count) for choices in column_choices]

    def sample_unique_keys(count: int) -> list[int]:
        return rng.sample(
            [*range(-3, count), *range(LARGE_INT, LARGE_INT + count)], count
        )

    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    timestamps = [
        midnight + timedelta(hours=hour, microseconds=micros)
        for hour in range(-9, 9)
        for micros in (-1, 0, 1)
    ]
    timestamps += [
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
        midnight + timedelta(seconds=30.25),
    ]
    dates = [
        date(2023, 1, 1) + timedelta(days=offset)
        for offset in (*range(0, 731, 9), 364, 365, 608, 609, 638, 730)
    ]
    date_keys = [int(f"{day:%Y%m%d}") for day in dates] + EDGE_CASE_DATE_KEYS
    quantities = [-2, 0, 1, 2, 3, 1000]
    sales_choices = (
        NAMES,
        EMAILS,
        NAMES,
        EDGE_CASE_STRINGS,
        VALID_DATES * 3 + INVALID_DATES,
        [*quantities, LARGE_INT],
        AMOUNTS,
        AMOUNTS,
    )
    customer_ids = sample_unique_keys(60)
    product_ids = sample_unique_keys(40)
    deliveries = list(
        zip(sample_unique_keys(150), *sample_columns(150, *sales_choices))
    )
    doubles = [round(rng.gauss(50, 30), 2) for _ in range(200)] + [
        0.0,
        -0.0,
        float("nan"),
    ]

    columns_by_table = {
        DELIVERIES: zip(*sample_values(deliveries, 300, null_weight=0)),
        "staging_sales": [
            sample_unique_keys(400),
            *sample_columns(400, *sales_choices, [True, False, False], timestamps),
        ],
        "dim_customers": [
            customer_ids,
            sample_values(NAMES, 60, null_weight=0),
            *sample_columns(60, EMAILS, *[EDGE_CASE_STRINGS[:4]] * 3, dates, dates),
        ],
        "dim_products": [
            product_ids,
            sample_values(NAMES, 40, null_weight=0),
            *sample_columns(
                40,
                EDGE_CASE_STRINGS,
                EDGE_CASE_STRINGS[:3],
                AMOUNTS,
                AMOUNTS,
                dates,
                dates,
            ),
        ],
        "fact_sales": [
            [f"sale-{number}" for number in range(500)],
            *sample_columns(
                500,
                [*customer_ids, -99],
                [*product_ids, -99],
                date_keys,
                quantities,
                *[AMOUNTS] * 4,
                timestamps,
            ),
        ],
        "etl_jobs": [
            [f"job-{number}" for number in range(60)],
            *sample_columns(
                60,
                EDGE_CASE_STRINGS,
                ["COMPLETED", "FAILED", "RUNNING", "failed"],
                timestamps,
                timestamps,
                range(40),
                range(9),
                EDGE_CASE_STRINGS,
            ),
        ],
        "store_metrics": sample_columns(
            400,
            *(range(900), doubles, range(300), doubles, doubles, doubles, doubles),
            *(
                [1e8 + value for value in doubles],
                [0.07],
                [True, False],
                [True],
                EDGE_CASE_STRINGS,
                EDGE_CASE_STRINGS,
                VALID_DATES,
                EDGE_CASE_STRINGS,
            ),
        ),
    }
    corrected_ids = sample_values([*columns_by_table["staging_sales"][0], -99], 300)
    columns_by_table["staging_corrections"] = [
        sample_unique_keys(300),
        corrected_ids,
        *[sample_values(choices, 300, null_weight=2) for choices in sales_choices],
    ]
    for table_name, columns in columns_by_table.items():
        write_table(output_dir, table_name, list(zip(*columns)))


def write_table(output_dir: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to ``<table_name>.parquet`` using the table's schema."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )

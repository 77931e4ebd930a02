"""Generate worst-case copies of the raw tables that still satisfy the source systems' data contracts.

All data written here is synthetic: values are deliberately nulled, corrupted, set to rule
boundaries and skewed onto hot keys.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from banklake.sources.raw import SCHEMAS

# Source system guarantees: these columns are never null, and the first column of most tables is unique.
NON_NULL_COLUMNS = {
    "ingested_at",
    "source_file",
    "feed",
    "kind",
    "code",
    "campaign_code",
    "started_at",
}
TRANSACTION_TABLE_KEYS = {
    "account_transactions": "transaction_id",
    "card_purchases": "purchase_id",
}

CORRUPTION_RATE = 0.06
LAST_DAY = date(2026, 12, 31)

AMOUNTS = [
    0.0,
    -0.0,
    0.004,
    0.005,
    -0.004,
    -0.005,
    1.005,
    2.675,
    50.0,
    1000.0,
    1000.004,
    1000.005,
    100_000.0,
]
AMOUNTS += [100_000.001, 200_000.0, 200_000.001, 250_000.0, 250_000.004, 250_000.005]
AMOUNTS += [1e17, -1e17, float("nan"), float("inf")]
DECIMAL_AMOUNTS = ["0", "0.01", "-0.01", "0.05"]
DECIMAL_RATES = ["0", "0.005", "0.015", "0.02"]
RATES = [
    0.0,
    0.00004,
    0.00005,
    -0.01,
    0.012,
    0.026,
    0.35,
    0.35004,
    0.35005,
    1e15,
    float("nan"),
]
FACTORS = [
    0.12,
    0.18,
    0.24,
    0.31,
    0.34,
    0.42,
    0.45,
    0.48,
    0.58,
    0.64,
    0.74,
    0.78,
    0.88,
    0.9,
    0.96,
    float("nan"),
]
INTEGERS = [-1, 0, 1, 2, 3, 29, 30, 31, 59, 60, 61, 89, 90, 91]
SCORES = [519, 520, 649, 650, 759, 760]
DAYS_AGO = [
    -1,
    0,
    45,
    46,
    60,
    61,
    89,
    90,
    91,
    120,
    121,
    179,
    180,
    181,
    306,
    364,
    365,
    2556,
    2557,
    25_000,
]
TEXTS = ["", " ", "\tAPP", "app\n", "ação", 'a "quoted", back\\slashed\r\nline']
TEXTS_BY_COLUMN = {
    "birth_date": [
        "2001-02-29",
        "2000-02-29",
        "2002-1-1",
        "1990-01-01\n",
        "1990-01-01 00:00",
        "2001-12-31",
        "0000-01-01",
    ],
    "monthly_income": [
        *"1412 1412.001 0.001 -0 250000 250000.004 1e3 +5 5. .5".split(),
        "9" * 45,
        "3000.005",
    ],
    "phone": ["000", "(00) 0", "abc", "+55 11 5550-0100", "５５"],
    "email": [" ", " Shared@Example.test ", "shared@example.test"],
    "tax_id_hash": ["", "shared", " shared"],
}


def _pick_edge_case_value(
    rng: random.Random, name: str, dtype: pa.DataType, value: object
) -> object:
    if pa.types.is_floating(dtype):
        return rng.choice(
            FACTORS
            if name.endswith("factor")
            else RATES if name in ("rate", "commitment") else AMOUNTS
        )
    if pa.types.is_decimal(dtype):
        return Decimal(
            rng.choice(DECIMAL_AMOUNTS if dtype.scale == 2 else DECIMAL_RATES)
        )
    if pa.types.is_int32(dtype):
        return rng.choice(SCORES if "score" in name else INTEGERS)
    if pa.types.is_date(dtype):
        return LAST_DAY - timedelta(days=rng.choice(DAYS_AGO))
    if pa.types.is_timestamp(dtype):
        return datetime(2027, 1, 1) - timedelta(
            days=rng.choice(DAYS_AGO), microseconds=rng.choice([0, 1])
        )
    if pa.types.is_string(dtype):
        return rng.choice(TEXTS_BY_COLUMN.get(name, [*TEXTS, f"  {value} ".lower()]))
    return value


def _maybe_corrupt_value(
    rng: random.Random, name: str, dtype: pa.DataType, value: object
) -> object:
    if value is None or rng.random() < CORRUPTION_RATE / 2:
        return None
    if pa.types.is_struct(dtype):
        return {
            field.name: _maybe_corrupt_value(
                rng, field.name, field.type, value[field.name]
            )
            for field in dtype
        }
    if pa.types.is_list(dtype):
        elements = [
            _maybe_corrupt_value(rng, name, dtype.value_type, element)
            for element in value
        ]
        elements += elements[:1] * (rng.random() < CORRUPTION_RATE)
        return rng.sample(elements, len(elements))
    return (
        _pick_edge_case_value(rng, name, dtype, value)
        if rng.random() < CORRUPTION_RATE
        else value
    )


def _corrupt_table(rng: random.Random, name: str, table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    for column_index, field in enumerate(table.schema):
        is_foreign_key = field.name.endswith("_id") and column_index > 0
        hot_key = rows[len(rows) // 2][field.name]
        for row in rows:
            if is_foreign_key and rng.random() < 1 / 3 and name != "customer_feeds":
                row[field.name] = hot_key
            elif name in TRANSACTION_TABLE_KEYS and field.name.endswith("_id"):
                row[field.name] = None if rng.random() < 0.01 else row[field.name]
            elif not field.name.endswith("_id") and field.name not in NON_NULL_COLUMNS:
                row[field.name] = _maybe_corrupt_value(
                    rng, field.name, field.type, row[field.name]
                )
    if name in TRANSACTION_TABLE_KEYS:
        # Rows with the same id, ingestion time and source file must be exact duplicates.
        deduped = {
            (
                row[TRANSACTION_TABLE_KEYS[name]],
                row["ingested_at"],
                row["source_file"],
            ): row
            for row in rows
        }
        rows = [
            *deduped.values(),
            *rng.sample(list(deduped.values()), 100),
            *[rows[-1]] * (len(rows) // 3),
        ]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def write_corrupted_copy(data_dir: str, target: Path, seed: int = 1) -> str:
    """Write a corrupted, shuffled copy of each table as three files, one with its column order reversed."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = _corrupt_table(rng, name, pq.read_table(f"{data_dir}/{name}.parquet"))
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        rows_per_file = table.num_rows // 3
        pq.write_table(table.slice(0, rows_per_file), table_dir / "part-0.parquet")
        pq.write_table(
            table.slice(rows_per_file, rows_per_file), table_dir / "part-1.parquet"
        )
        pq.write_table(
            table.slice(2 * rows_per_file).select(table.column_names[::-1]),
            table_dir / "part-2.parquet",
        )
    return str(target)


def write_empty_copy(data_dir: str, target: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)

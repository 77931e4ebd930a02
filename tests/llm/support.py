"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SYLLABLES = (
    "th",
    "er",
    "on",
    "an",
    "ing",
    "tion",
    "ble",
    "é",
    "sch",
    "ñ",
    "ou",
    "st",
    "ke",
    "mi",
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "kept",
    "digest",
    "locator",
    "node",
    "group",
    "component",
    "payload",
    "start",
    "length",
    "offset",
    "sequence_id",
    "ids",
    "chunk",
    "row_key",
    "shard",
    "batch",
    "rank",
    "host",
    "path",
    "rule",
    "verdict",
    "id",
    "original",
    "sha256",
    "copies",
    "salts",
    "_metadata",
    "_salt",
    "fingerprint",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice([stem] * 8 + [stem.capitalize()]) + rng.choice(
            [" "] * 12 + [", ", ". ", ".\n"]
        )

    return "".join(generate_word() for _ in range(num_words)).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Leading and trailing  ",
    "It's ÉLAN, İstanbul ΣΟΦΟΣ é ́ ﬁn 東京 🙂🙂 𝒳!",
    "no break  space\x85next\x00nul\x1c \n\n\n end",
    "a.b,c...d--e's 'll don't 3.14 1,000 x_y_z (z) \"q\"",
    "before<|endoftext|>after <s> </s>",
    "a" * 3000,
    "-" * 700 + " " * 300 + "=" * 100,
    generate_text(1, 12_000),
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus extra columns to test name collisions."""
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    ).repartition(3)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_statement(statement: str, data_dir: str, table: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement).to_arrow_table()

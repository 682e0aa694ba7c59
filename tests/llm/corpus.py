"""Helpers for small test corpora. All text, addresses and numbers in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waitmart.session import create_small_df

SYLLABLES = ["ba", "ko", "mi", "ré", "tu", "sen", "öl", "da", "ñi", "vor", "ul", "phe"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "one two",
    "Ünïcödé ΣΟΦΟΣ İstanbul straße",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}é",
    "漢字かな交じり文。",
    "\N{GRINNING FACE}\N{ZERO WIDTH JOINER}\N{ROCKET} a\N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c",
    "nul\0byte \x1c!\x1f \x85",
    "it's we'll I'M 'd'",
    "1234567 ½ ٣",
    "  lead\n\n trail  ",
    "\N{BYTE ORDER MARK}marked",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "a" * 3000,
]
# Column names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "added",
    "row_key",
    "salt",
    "salts",
    "key_hash",
    "group_size",
    "digest",
    "repeat",
    "lane",
    "size",
    "slice",
    "root",
    "day",
    "host",
    "document",
    "a.b",
)


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def table(spark, rows, schema: str = "doc_id long, text string", partitions: int = 3):
    return create_small_df(spark, rows, schema).repartition(partitions)


def make_documents_df(spark, texts):
    return table(spark, list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df, column: str) -> list:
    return [row[column] for row in df.orderBy("doc_id").collect()]


def stored(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def write_corpus(folder, documents=(), labels=(), pages=()) -> str:
    """Write the documents, labels and pages tables from tuples in schema order."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            documents,
            {"doc_id": long_type, "text": string_type, "source": string_type},
        ),
        "labels": (labels, {"doc_id": long_type, "toxic": pa.int32()}),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
    }
    for name, (rows, columns) in tables.items():
        records = [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Small test corpora. All texts, addresses and numbers are synthetic, and many are deliberate edge cases."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "one",
    "Two WORDS",
    " padded  twice   thrice \n",
    "it's we'll I'M don't!'s '' 'll.,;",
    "ünï ÇÖDÉ ΟΔΟΣ İi é ́x 日本語 \U0001f3d5\U0001f3d5",
    "no break   em    　 next\x85 line \x1c\x1f \x00 zero",
    "a<|endoftext|>b <|endoftext|>\n<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "12345678901234567890 1.2.3 a.b,c:d",
    "a" * 3_000 + " " * 500 + "-" * 2_000,
    "again and " * 400,
    "again and " * 400,
]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    syllables = "an er in on re th ing tion ble ou ea st".split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
        ).capitalize()
        + "."
    )


def make_long_text() -> str:
    """Build a text that is longer than a task processes in one step and ends in a unique suffix."""
    return "\n".join([prose(1, 5_000)] * 70) + " the very end"


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^ \t-\r]+", text.encode().lower().decode() if lower else text)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(2)


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Return a mapping from each row's ID (the first column) to its value in `column`."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_sql(data_dir: str, sql: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql)

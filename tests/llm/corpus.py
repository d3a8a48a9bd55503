"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
SYLLABLES = {
    "north": "bra sk ul tor en vik ha mm ord".split(),
    "south": "la mi ño ca ri ó zu que ta".split(),
    "east": "ши ко ра на то ми же ль".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One Word",
    "É é\0É",
    "a " * 90,
    "a b " * 45,
    "😀 " * 30,
    "x" * 70_000,
]
# Disable partition coalescing and auto-broadcast so that a group's rows are spread across multiple tasks.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    "spark.sql.shuffle.partitions": 3,
}


def words(random: Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, count: int, language: str = "north") -> str:
    return "".join(
        word + random.choice([" "] * 12 + [", ", ". ", ".\n"])
        for word in words(random, count, language)
    )


def junk(random: Random, count: int) -> str:
    add_noise = random.choice(
        [
            lambda word: f"{word}$$%",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
        ]
    )
    return " ".join(map(add_noise, words(random, count)))


def apply_random_edits(
    random: Random, tokens: Sequence[str], num_edits: int
) -> list[str]:
    edited_tokens = list(tokens)
    for index in random.sample(range(len(edited_tokens)), num_edits):
        edited_tokens[index] = f"edit{random.getrandbits(40)}"
    return edited_tokens


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the named corpus table's schema. Missing trailing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS[name], rows), SCHEMAS[name]
    ).coalesce(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.`name"], F.lit("mine")))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables and return the directory. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)

"""Small test corpora. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newslens.llm.queries import SCHEMAS
from newslens.sources.tables import table_path
from tests.support import make_arrow_table, make_dataframe


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "tion", "ble", "é"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choice([""] * 9 + [",", "."]) for word in words
    ).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "It's THEY'RE '90s, isn't it?!  3.14159 (x_y) --",
    "no\u00a0break em\u2003space\x85next\x1cfile\u200bzero",
    "Café ÉCOLE Straße ΟΔΟΣ İstanbul ǅ ÿ× ª ² 日本語 🎉\x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| x</w>y",
    "the same text in several rows",
    "The Same   text in several ROWS",
    "the same text in several rows",
    "a" * 3000,
    generate_text(0, 30_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in column_names})


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))

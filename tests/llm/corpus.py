"""Synthetic test texts and helpers for loading them into DataFrames."""

import os
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.workspace import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  leading and trailing  \n\n",
    "no break     　 spaces\x85 here",
    "zero\x00byte \x00\x00",
    "é ́ İstanbul ΟΔΟΣ. ﬁn 中文 字 ไทย 😀 👨‍👩‍👧 𝒳",
    "it's 'quoted', isn't it?! 3.14 a.b,c <|endoftext|> <s> ▁mark",
    "ab" * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row block part group size score kept cut spans counts label offset length component_id first host".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ré tu an ber ßo the ing qu zy".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_document_texts(sf_dir: str) -> list[tuple[int, str]]:
    return list(
        zip(
            *pq.read_table(f"{sf_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)

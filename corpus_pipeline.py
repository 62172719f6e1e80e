"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Every stage except the last preserves the columns of ``docs``. Stage outputs are checkpointed to
``spark.checkpoint.dir``, so losing an executor recomputes at most one stage. A stage's intermediate files are deleted
when it finishes. All stages handle texts of any length without truncation, and return no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm import queries
from tickvol.llm.jaccard_join import drop_near_duplicates
from tickvol.llm.quality import drop_low_quality
from tickvol.llm.substring_dedup import remove_repeats
from tickvol.llm.tasks import materialize_with_cleanup
from tickvol.llm.toxicity import drop_toxic

# A text must still meet the quality rules' minimum word count after its duplicate passages are removed.
MIN_WORDS_AFTER_DEDUP = 50


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null texts are scored as empty strings."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows that share an ID are reduced to one. Rows with a null ID are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document, and update ``n_chars`` if present.

    A row is dropped only if the removal leaves it with fewer than ``MIN_WORDS_AFTER_DEDUP`` words.
    """
    deduped = remove_repeats(docs, min_words_left=MIN_WORDS_AFTER_DEDUP)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into 2,048-token sequences. Null texts are treated as empty strings."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing layout of the retained text."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs

"""Build a size-limited sample of labelled texts for training the classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.tasks import sanitize_text, materialize
from tickvol.workspace import create_small_df

MAX_CLASSES = 1000


def build_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    shard_bytes: int,
    max_bytes: float = math.inf,
) -> DataFrame:
    """Return distinct ``text, label`` pairs for at most ``max_rows`` of the ``doc_id, label`` rows in ``labels``.

    Sampling is class-balanced as far as class sizes allow, so rare classes stay represented. Null labels, null
    ids and empty texts are skipped. ``draw`` is a pseudo-random sort key and ``shard`` assigns pairs to shards of
    about ``shard_bytes``; both derive from a hash of the text. Only the sampled texts are shuffled. If they exceed
    ``max_bytes``, they are downsampled to about that size; individual texts are never truncated.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts_df = labels.groupBy("label").count()
    class_counts = class_counts_df.limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    labels_with_counts = labels.join(
        F.broadcast(
            create_small_df(labels.sparkSession, class_counts, class_counts_df.schema)
        ),
        "label",
    )
    ranked_labels = labels_with_counts.withColumn(
        "place_in_class", (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    )
    candidates = ranked_labels.where(F.col("place_in_class") <= 2 * max_rows + 100)
    sampled_labels = candidates.orderBy("place_in_class", "doc_id", "label").limit(
        max_rows
    )

    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .where("text != ''")
    )
    sample = materialize(
        texts.select(sanitize_text("text").alias("text"), "label").distinct(),
        "training-sample",
    )
    n_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    text_hash = F.xxhash64("text")
    if n_bytes > max_bytes:
        sample = sample.where(text_hash / 2.0**64 + 0.5 < max_bytes / n_bytes)
        n_bytes = max_bytes
    return sample.withColumns(
        {
            "draw": text_hash,
            "shard": F.pmod(text_hash, F.lit(math.ceil(n_bytes / shard_bytes))),
        }
    )

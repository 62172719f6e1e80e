"""Predefined queries over the ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations`` tables.

Each query applies one operator to a full table from a data directory. Large outputs are reported as checksums.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm.chat_windows import conversation_checksums, format_conversations
from tickvol.llm.embedding_dedup import near_duplicate_vectors
from tickvol.llm.filter_audit import audit_filters, basic_filters
from tickvol.llm.html_extraction import extract_main_text
from tickvol.llm.jaccard_join import near_duplicate_clusters
from tickvol.llm.language_id import identify_language, train_language_id
from tickvol.llm.packing import tokenize_into_pieces, pack_pieces
from tickvol.llm.periodic_runs import find_runs, most_repeated_run
from tickvol.llm.piece_coding import encode_pieces
from tickvol.llm.piece_lattice import PieceModel
from tickvol.llm.quality import assess_quality
from tickvol.llm.substring_dedup import find_repeats
from tickvol.llm.token_store import read_token_store, write_token_store
from tickvol.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tickvol.sources import files
from tickvol.workspace import scratch_path


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and decode the token ids back to text."""
    model = PieceModel.load(
        spark, _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    encoded_df = encode_pieces(
        read(spark, data_dir, "documents"), model, round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_pieces", "decoded"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    scored_df = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out(5, 0).alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return near_duplicate_clusters(
        read(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return packing_layout(read(spark, data_dir, "documents"), tokenizer_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = assess_quality(read(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols,
        *(name for name in quality_df.columns if name not in leading_cols),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions_df = identify_language(
        documents, train_language_id(documents.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_store(
        read(spark, data_dir, "documents"),
        path,
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document and return per-document removal stats."""
    return find_repeats(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), min_cosine=0.93)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what the five basic filters drop in each of their 120 orderings, with losses by label."""
    labels = read(spark, data_dir, "labels")
    label_subsets = {
        "good_lost": labels.where("quality = 1"),
        "toxic_lost": labels.where("toxic = 1"),
    }
    return audit_filters(
        read(spark, data_dir, "documents"),
        basic_filters(),
        F.col("lang"),
        label_subsets,
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    return train_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").where(~_is_held_out(5, 0)),
    )


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``documents`` and pack the pieces. Token ids are replaced with checksums before any shuffle."""
    pieces_df = tokenize_into_pieces(
        documents, _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def chat_report(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations into 2,048-token windows and compute per-conversation checksums from the windows."""
    windows_df = format_conversations(
        conversations, _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return conversation_checksums(windows_df)


def periodicity_report(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and checksums of its runs and collapsed text."""
    serialized_runs_sql = "array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n'), '')"
    return (
        find_runs(documents)
        .withColumn("strongest", most_repeated_run(F.col("runs")))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "strongest.*",
            "1000 * strongest.length div strongest.period AS exponent_milli",
            f"sha2({serialized_runs_sql}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return files.join(
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}",
        filename,
    )

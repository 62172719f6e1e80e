"""Tokenize chat windows for training and convert their code point loss spans to token-level labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.arrays import make_struct_array
from tickvol.llm.chat_template import ChatTemplate
from tickvol.llm.tasks import chunked_udf, sanitize_text
from tickvol.llm.tokenizing import CachingTokenizer

# The label conventionally ignored by cross-entropy loss.
IGNORE_INDEX = -100


def with_token_labels(
    windows: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``input_ids`` and ``labels`` to ``format_conversations`` output, using the same tokenizer and template.

    A token's label is its id if it overlaps one of the ``loss_spans`` or the closing marker that follows, so the
    model also learns to end its turn. All other labels are ``IGNORE_INDEX``, including responses repeated as context.

    Windows are never truncated. Null text and null spans are treated as empty. All rows are preserved, including
    duplicates, and existing columns are kept unless they have one of these two names. No shuffle is required.
    """
    tokenizer = CachingTokenizer.broadcast(windows.sparkSession, tokenizer_path)
    closing_len = len(template.closing)

    def tokenize_and_label(texts: pa.Array, spans: pa.Array) -> pa.Array:
        input_ids, labels = [], []
        for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
            token_ids, token_starts, token_ends = tokenizer.value.with_places(text)
            span_starts, span_lengths = (
                np.array([(span["start"], span["length"]) for span in row_spans or ()])
                .reshape(-1, 2)
                .T
            )
            n_spans_started = np.searchsorted(span_starts, token_ends)
            n_spans_ended = np.searchsorted(
                span_starts + span_lengths + closing_len, token_starts, "right"
            )
            input_ids.append(token_ids)
            labels.append(
                np.where(n_spans_started > n_spans_ended, token_ids, IGNORE_INDEX)
            )
        list_type = pa.list_(pa.int32())
        return make_struct_array(
            input_ids=pa.array(input_ids, list_type), labels=pa.array(labels, list_type)
        )

    labelled = chunked_udf(
        tokenize_and_label, "input_ids array<int>, labels array<int>"
    )(sanitize_text("text"), F.col("loss_spans"))
    return windows.withColumns(
        {"input_ids": labelled["input_ids"], "labels": labelled["labels"]}
    )

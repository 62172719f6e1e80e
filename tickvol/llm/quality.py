"""Repetition-based text quality filters.

Text is split into words on ASCII whitespace, and word n-grams are compared by rolling hash for increasing n.
Only a repeated n-gram can be the prefix of a longer repeated one, so each pass prunes the candidate positions.
No shuffle is needed: each text is evaluated independently and in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.llm.arrays import (
    HASH_BASE,
    first_indices_and_counts,
    is_first_in_row,
    mix64,
    sizes_to_offsets,
    value_lengths,
    make_struct_array,
)
from tickvol.llm.tasks import chunked_udf, sanitize_text
from tickvol.llm.words import Words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "line_chars",
    "dup_line_chars",
)

BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS gram
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. The first two are the base rules.

    Attributes:
        min_words: minimum word count.
        max_repeat_words: maximum fraction of words in repeated trigrams, including the first occurrence.
        max_dup_ngram_chars: for each n, maximum fraction of word characters in n-grams seen earlier in the text.
        max_dup_line_chars: maximum fraction of line characters in lines seen earlier in the text.
        max_symbols: maximum fraction of word characters that match ``SYMBOL_PATTERN``.
    """

    min_words: int = 50
    max_repeat_words: float = 0.5
    max_dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.5, 3: 0.4, 5: 0.3, 10: 0.25}
    )
    max_dup_line_chars: float = 0.3
    max_symbols: float = 0.05


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and the ``failed_rules`` names for each input row.

    Null text is treated as empty: its counts are 0 and it fails ``min_words``. Null ids and duplicate rows get no
    special handling, and long texts are never truncated. Columns other than ``doc_id`` and ``text`` are ignored.
    Empty input returns no rows.
    """
    counts_df = documents.select("doc_id", _build_counts_column(rules).alias("counts"))
    failures = _build_failure_conditions(F.col("counts"), rules)
    return counts_df.select(
        "doc_id",
        "counts.*",
        (failures["min_words"] | failures["max_repeat_words"]).alias("base_failed"),
        (~F.greatest(*failures.values())).alias("kept"),
        F.concat_ws(
            ",", *(F.when(failed, name) for name, failed in failures.items())
        ).alias("failed_rules"),
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    return documents.where(
        ~F.greatest(
            *_build_failure_conditions(_build_counts_column(rules), rules).values()
        )
    )


def _build_failure_conditions(counts: Column, rules: QualityRules) -> dict[str, Column]:
    def exceeds_ratio(numerator: str, max_ratio: float, denominator: str) -> Column:
        return counts[numerator] > max_ratio * counts[denominator]

    return {
        "min_words": counts["n_words"] < rules.min_words,
        "max_repeat_words": exceeds_ratio(
            "n_repeat_words", rules.max_repeat_words, "n_words"
        ),
        **{
            f"max_dup_{n}gram_chars": exceeds_ratio(
                f"dup_{n}gram_chars", max_ratio, "word_chars"
            )
            for n, max_ratio in rules.max_dup_ngram_chars.items()
        },
        "max_dup_line_chars": exceeds_ratio(
            "dup_line_chars", rules.max_dup_line_chars, "line_chars"
        ),
        "max_symbols": exceeds_ratio("n_symbols", rules.max_symbols, "word_chars"),
    }


def _build_counts_column(rules: QualityRules) -> Column:
    lengths = sorted(rules.max_dup_ngram_chars)
    if lengths and lengths[0] < 2:
        raise ValueError("an n-gram has at least two words")
    names = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths)]
    compute_counts = partial(_compute_text_counts, lengths=lengths, names=names)
    return chunked_udf(compute_counts, ", ".join(f"{name} bigint" for name in names))(
        sanitize_text("text")
    )


def _compute_text_counts(
    texts: pa.Array, lengths: Sequence[int], names: Sequence[str]
) -> pa.StructArray:
    words = Words.split(texts)
    offsets = words.offsets()
    cumulative_chars = sizes_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.code]
    )
    cumulative_symbols = sizes_to_offsets(
        pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()[words.code]
    )
    counts = {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(cumulative_chars[offsets]),
        "n_symbols": np.diff(cumulative_symbols[offsets]),
        **_line_counts(texts),
    }
    for n, repeat_starts, dup_starts in _find_repeated_ngrams(
        words, max([REPEAT_WINDOW, *lengths])
    ):
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = np.bincount(
                words.row[repeat_starts],
                _non_overlapping_ends(repeat_starts, n) - repeat_starts,
                len(texts),
            )
        dup_chars = (
            cumulative_chars[_non_overlapping_ends(dup_starts, n)]
            - cumulative_chars[dup_starts]
        )
        counts[f"dup_{n}gram_chars"] = np.bincount(
            words.row[dup_starts], dup_chars, len(texts)
        )
    return make_struct_array(**{name: counts[name].astype(np.int64) for name in names})


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n from 2 with the starts of n-grams repeated within a text, with and without first occurrences."""
    token_hashes = mix64(words.row << 32 | words.code)
    text_end = words.offsets()[words.row + 1]
    starts = np.arange(len(token_hashes))
    hashes = token_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + token_hashes[starts + n - 1]
        first_idx, count = first_indices_and_counts(hashes)
        dup_starts = starts[first_idx != np.arange(len(starts))]
        starts = starts[count > 1]
        hashes = hashes[count > 1]
        yield n, starts, dup_starts


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return n-gram end positions, each clipped to the next start so that overlapping words are counted once."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = value_lengths(pc.ascii_trim_whitespace(lines)) > 0
    row = np.repeat(np.arange(len(texts)), value_lengths(lines_per_text))[has_word]
    lines = lines.filter(has_word)
    line_lengths = pc.utf8_length(lines).to_numpy()
    is_duplicate = ~is_first_in_row(
        row, lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
    )
    return {
        "n_dup_lines": np.bincount(row, is_duplicate, len(texts)),
        "line_chars": np.bincount(row, line_lengths, len(texts)),
        "dup_line_chars": np.bincount(row, line_lengths * is_duplicate, len(texts)),
    }

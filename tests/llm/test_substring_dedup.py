import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    read_document_texts,
    generate_text,
    setting,
)
from tests.support import assert_same_rows
from tickvol.llm import queries
from tickvol.llm.shared_keys import BLOCK_BYTES_SETTING
from tickvol.llm.substring_dedup import find_repeats, remove_repeats
from tickvol.llm.suffix_arrays import build_lcp_array, build_suffix_array


def brute_force_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for i in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[i : i + width], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if doc_id is not None and first_doc_ids[data[i : i + width]] < doc_id:
                removal_mask[i : i + width] = b"x" * width
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60),
    st.integers(1, 3),
    st.integers(1, 70),
    st.booleans(),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, n_repeats, depth, use_int32):
    text = [symbol << 23 * use_int32 for symbol in text * n_repeats]
    symbols = np.array(text, np.int32 if use_int32 else np.uint8)
    suffix_array = build_suffix_array(symbols, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(text))
    )
    expected_lcp = [
        len(os.path.commonprefix([prev, curr]))
        for prev, curr in zip([[], *prefixes], prefixes)
    ]
    assert build_lcp_array(symbols, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("width, shard_bytes", [(50, 1 << 19), (50, 3000), (13, 1500)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, width, shard_bytes):
    if shard_bytes == 3000:
        # Force the plan for a very large corpus: no broadcasts, and multi-hop routing of shuffle payloads.
        monkeypatch.setattr("tickvol.llm.tasks.MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr("tickvol.llm.shared_keys.MAX_FAN_OUT", 3)
    rng = random.Random(1)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 6000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        apply_random_edits(long_text, 1, 30),
        *(apply_random_edits(passage, i, i % 4) for i in range(150)),
    ]
    texts += [
        f"{generate_text(i, 20)}{passage[: rng.randint(40, 60)]}{generate_text(i + 99, 9)}"
        for i in range(3, 60)
    ]
    texts += [
        "".join(rng.choices("a\0", [9, 1], k=rng.randint(45, 200))) for _ in range(30)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, passage),
        (900, generate_text(900, 30)),
        (900, generate_text(900, 30)),
        (900, passage),
    ]
    with setting(spark, BLOCK_BYTES_SETTING, 20_000):
        assert_same_rows(
            find_repeats(documents(spark, rows), width, shard_bytes),
            brute_force_dedup(rows, width),
        )


def test_matches_respect_document_boundaries_and_require_earlier_document(spark):
    text = "".join(f"{i:02}" for i in range(30))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, f"{text} {text}"),
        (4, text[:49]),
        (5, text[:50]),
    ]
    deduped_texts = [
        row.kept.decode()
        for row in find_repeats(documents(spark, rows)).orderBy("doc_id").collect()
    ]
    assert deduped_texts == [text for _, text in rows[:4]] + [""]


def test_remove_repeats_respects_utf8_character_boundaries(spark):
    # The two characters before the passage share their last UTF-8 byte; the two after it share their first.
    passage = "x" * 60
    docs_df = documents(
        spark, [(1, f"é{passage}é"), (2, f"a ĩ{passage}è b"), (3, None)]
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df, documents(spark, [(1, f"é{passage}é"), (2, "a  b"), (3, None)])
    )


def test_remove_repeats_handles_long_texts_and_drops_short_remainders(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (1, long_text),
        (2, f"a b {long_text[5000:]}!c"),
        (3, f"a!{long_text[-999:]} b"),
        (4, "short"),
        (5, None),
        (6, long_text),
    ]
    expected = documents(
        spark, [(1, long_text), (2, "a b !c"), (4, "short"), (5, None)]
    )
    assert_same_rows(remove_repeats(documents(spark, rows), min_words_left=3), expected)


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(
            read_document_texts(small), 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small), expected)

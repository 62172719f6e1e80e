import json
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    generate_text,
    setting,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tickvol.llm import pfor, queries
from tickvol.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from tickvol.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from tickvol.llm.tokenizing import CachingTokenizer
from tickvol.workspace import create_small_df

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|STARTOFTEXT|>"]


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize(
    "name, prefix_space", [(WORDS, False), (BYTES, False), (BYTES, True)]
)
def test_caching_tokenizer_matches_reference_tokenizer(
    name, prefix_space, specials_as_text
):
    config = json.loads(Tokenizer.from_file(get_tokenizer_path(name)).to_str())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    rng = random.Random(1)
    alphabet = [*"ab sS'tΣ.,!<|>1\n\t\r ̸́ \x1f\x85é中ไ😀", " ", "the", *SPECIAL_TOKENS]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(alphabet, k=30)) for _ in range(2000)),
    ]
    caching_tokenizer = CachingTokenizer(json.dumps(config), specials_as_text)
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    reference_tokenizer.encode_special_tokens = specials_as_text
    for batch in (texts[:1000], texts):
        [(_, ids, offsets)] = caching_tokenizer.documents(pa.array(batch), 0)
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(reference_tokenizer, batch)


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), max_size=50),
    st.integers(1, 20),
    st.sampled_from([1, 50, 90, 100]),
    st.tuples(st.integers(0, 400), st.integers(0, 400)),
)
def test_pfor_blocks_round_trip(values, n_repeats, percentile, bounds):
    values = np.array(values * n_repeats, np.uint32)
    segment = pfor.encode(values, percentile)
    assert pfor.decode(segment).tolist() == values.tolist()
    assert pfor.decode(segment, *bounds).tolist() == values[slice(*bounds)].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(12_800) % 16
    values[::64] = 2**31
    assert (
        len(pfor.encode(values)) < 0.7 * len(values) < len(pfor.encode(values, 100)) / 5
    )


def test_token_store_preserves_all_ids_in_order(spark, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 40_000),
                *(generate_text(i, 300) for i in range(99)),
            ]
        ),
    ]
    rows += [rows[-1], (2**40, "a"), (2**40, "b")]
    ids = reference_token_ids(
        Tokenizer.from_file(get_tokenizer_path(BYTES)), [text for _, text in rows]
    )
    path = str(tmp_path / "s")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_token_store(documents(spark, rows[::-1]), path, get_tokenizer_path(BYTES))
    assert (
        len(json.loads((tmp_path / "s/manifest.json").read_text())["shard_tokens"]) > 1
    )

    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (doc_id, start, len(doc_tokens), ids_to_bytes(doc_tokens))
        for (doc_id, _), start, doc_tokens in zip(rows, starts, ids)
    ]
    assert_same_rows(read_token_store(spark, path), expected)
    range_rows = read_token_range(spark, path, 1001, 150_003).orderBy("start").collect()
    assert b"".join(row.ids for row in range_rows) == ids_to_bytes(
        np.concatenate(ids)[1001:150_003]
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), path, get_tokenizer_path(BYTES))


def test_empty_input(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path / "s"), get_tokenizer_path(BYTES)
    )
    assert read_token_store(spark, str(tmp_path / "s")).collect() == []
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_path(WORDS))
        ).collect()
        == []
    )


def test_best_two_fit_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing would need three bins: 5 + 4, 4 + 3 + 2 and 2.
    plan = list(best_two_fit(np.bincount([5, 4, 4, 3, 2, 2], minlength=11)))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 4, 2]), 1)]


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 10**12)), min_size=1, max_size=40
    )
)
def test_packing_plan_assigns_each_piece_exactly_once(counts):
    packed_counts = Counter()
    for pattern, n_repeats in best_two_fit(np.array([0, *counts])):
        assert n_repeats > 0 and sum(pattern.elements()) <= len(counts)
        packed_counts.update(
            {length: count * n_repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_sequences_contain_all_pieces_without_gaps(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                generate_text(1, 5000),
                *(generate_text(i, i) for i in range(60)),
            ]
        )
    ]
    rows += [rows[3], (None, "no id")]
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(
            documents(spark, rows), get_tokenizer_path(WORDS), capacity=64
        )
    )
    layout_df = pack_pieces(pieces_df, capacity=64)
    ids = reference_token_ids(
        Tokenizer.from_file(get_tokenizer_path(WORDS)), [text for _, text in rows]
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(doc_tokens[start : start + 64]),
            ids_to_bytes(doc_tokens[start : start + 64]),
        )
        for (doc_id, _), doc_tokens in zip(rows, ids)
        for start in range(0, len(doc_tokens), 64)
    ]
    assert_same_rows(
        layout_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )

    sequences = dict(
        assemble_sequences(layout_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in layout_df.collect()
    )
    # Bin-packing lower bound: a piece counts as a full sequence if only pieces shorter than ``min_length`` fit with it.
    lengths = np.array([piece[3] for piece in expected])
    min_total_capacity = max(
        np.where(lengths > 64 - min_length, 64, lengths)[lengths >= min_length].sum()
        for min_length in range(33)
    )
    assert max(map(len, sequences.values())) == 4 * 64 and len(sequences) == -(
        -min_total_capacity // 64
    )
    assert layout_df.select("sequence_id", "offset").distinct().count() == len(expected)


def test_pack_pieces_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, 65)], "doc_id bigint, piece int, length bigint"
            ),
            capacity=64,
        )


def test_queries_preserve_token_counts(spark, small):
    texts = [text for _, text in sorted(read_document_texts(small))]
    stored_rows = queries.stored_tokens(spark, small).orderBy("start").collect()
    assert [row.n_tokens for row in stored_rows] == [
        *map(
            len,
            reference_token_ids(Tokenizer.from_file(get_tokenizer_path(BYTES)), texts),
        )
    ]
    layout_pdf = queries.packed_sequences(spark, small).toPandas()
    assert layout_pdf["length"].sum() == sum(
        map(
            len,
            reference_token_ids(Tokenizer.from_file(get_tokenizer_path(WORDS)), texts),
        )
    )
    assert layout_pdf["sequence_id"].nunique() <= layout_pdf["length"].sum() // 2048 + 2


def test_queries_encode_special_tokens_as_reserved_ids(spark, tmp_path):
    texts = [f"a {token} b{token}." for token in SPECIAL_TOKENS] + ["plain"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    byte_bpe_ids, word_bpe_ids = (
        reference_token_ids(Tokenizer.from_file(get_tokenizer_path(name)), texts)
        for name in (BYTES, WORDS)
    )
    assert 50256 in byte_bpe_ids[0] and 49406 in word_bpe_ids[1]

    starts = np.cumsum([0, *map(len, byte_bpe_ids)]).tolist()
    expected = [
        (i, starts[i], len(ids), zlib.crc32(ids_to_bytes(ids)))
        for i, ids in enumerate(byte_bpe_ids)
    ]
    assert_same_rows(queries.stored_tokens(spark, str(tmp_path)), expected)
    layout_df = queries.packed_sequences(spark, str(tmp_path)).select(
        "doc_id", "start", "length", "ids_crc32"
    )
    assert_same_rows(
        layout_df,
        [
            (i, 0, len(ids), zlib.crc32(ids_to_bytes(ids)))
            for i, ids in enumerate(word_bpe_ids)
        ],
    )

import random
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_same_rows
from tickvol.llm import queries
from tickvol.llm.parcels import pack_lists, pack_strings, unpack_lists, unpack_strings
from tickvol.llm.piece_coding import decode_pieces, encode_pieces
from tickvol.llm.piece_lattice import PieceModel, segment_words
from tickvol.workspace import create_small_df

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, get_tokenizer_path(MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=get_tokenizer_path(MODEL))


def test_encode_and_decode_match_sentencepiece(spark, model, library):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(list(model.pieces), k=30)) for _ in range(300)]
    char_runs = [
        "".join(rng.choice(" -=*.aes_/") * rng.randint(1, 40) for _ in range(9))
        for _ in range(100)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 30_000), *random_texts, *char_runs]
        ),
        (None, "no id"),
        (3, "one"),
        (3, "same id"),
    ]
    encoded_df = encode_pieces(
        documents(spark, rows), model, block_bytes=8_000, region_bytes=100_000
    )
    expected = [
        (doc_id, ids, library.decode(ids))
        for doc_id, text in rows
        for ids in [library.encode(text or "")]
    ]
    assert_same_rows(
        encoded_df.withColumn("text", decode_pieces("ids", model)), expected
    )


def test_long_unsplittable_runs_match_sentencepiece_and_round_trip(
    spark, model, library
):
    dna = "".join(random.Random(3).choices("acgt", k=50_000))
    rows = [
        *enumerate(
            [
                "=" * 2000,
                "a" * 3000,
                "a" * 300_000,
                "ée" * 5000,
                dna,
                f"x{' ' * 4001}{dna[:5000]}.",
            ]
        )
    ]
    encoded_df = encode_pieces(documents(spark, rows), model)
    expected = [(doc_id, library.encode(text), text) for doc_id, text in rows]
    assert_same_rows(
        encoded_df.withColumn("text", decode_pieces("ids", model)), expected
    )


def test_long_word_fallback_matches_sentencepiece_on_arbitrary_text(
    spark, model, library
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS[2:9],
        *("".join(rng.choices(list(model.pieces), k=30)) for _ in range(300)),
    ]
    words_df = create_small_df(spark, [(f" {text}",) for text in texts], "word string")
    expected = [(f" {text}", library.encode(text)) for text in texts]
    assert_same_rows(segment_words(words_df, model, longest_in_row=0), expected)


@pytest.mark.parametrize("longest_in_row", [0, 100])
def test_unigram_model_selects_highest_scoring_segmentation(spark, longest_in_row):
    rng = random.Random(2)
    vocab = {"".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)} | set(
        "abc"
    )
    pieces = {
        piece: (300 + i, -rng.uniform(1, 9)) for i, piece in enumerate(sorted(vocab))
    }
    scores = dict(pieces.values())

    @cache
    def best_score(word):
        return (
            max(
                pieces[prefix][1] + best_score(word[len(prefix) :])
                for prefix in pieces
                if word.startswith(prefix)
            )
            if word
            else 0
        )

    words = {("".join(rng.choices("abc", k=rng.randint(1, 14))),) for _ in range(200)}
    words_df = create_small_df(spark, [*words, ("aé",)], "word string")
    actual = dict(
        segment_words(
            words_df, PieceModel(pieces, first_byte_id=3, is_bpe=False), longest_in_row
        ).collect()
    )
    assert actual.pop("aé") == [pieces["a"][0], 3 + 0xC3, 3 + 0xA9]
    assert all(
        sum(map(scores.get, ids)) == pytest.approx(best_score(word))
        for word, ids in actual.items()
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    rows = [
        (None,),
        ([],),
        ([1, *word_ids, None, -5, 10**6, 2],),
        ([model.first_byte_id + 0xFF],),
    ]
    decoded_df = create_small_df(spark, rows, "ids array<int>").select(
        decode_pieces("ids", model)
    )
    assert [text for (text,) in decoded_df.collect()] == ["", "", "word", "�"]


def test_encode_handles_blocks_without_words(spark, model):
    encoded_df = encode_pieces(
        documents(spark, [(1, None), (None, ""), (1, None)]), model, round_trip=True
    )
    assert_same_rows(encoded_df, [(1, [], ""), (None, [], ""), (1, [], "")])


def test_join_does_not_shuffle_blocks(spark, model):
    encoded_df = encode_pieces(
        documents(spark, [(i, generate_text(i, 200)) for i in range(20)]),
        model,
        block_bytes=4_000,
    )
    assert len(encoded_df.collect()) == 20
    join_plan = (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("SortMergeJoin")[2]
    )
    plan_above_scan, _, scan = join_plan.partition("FileScan")
    assert "Exchange" not in plan_above_scan and "codes" in scan.splitlines()[0]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@given(st.lists(st.text()), st.lists(st.lists(st.integers(-(2**31), 2**31 - 1))))
def test_string_and_list_serialization_round_trips(strings, int_lists):
    assert (
        unpack_strings(pack_strings(pa.array(["cut off", *strings])[1:])).to_pylist()
        == strings
    )
    assert (
        unpack_lists(
            pack_lists(pa.array([[7], *int_lists], pa.list_(pa.int32()))[1:])
        ).to_pylist()
        == int_lists
    )


def test_empty_input(spark, model):
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_query_matches_sentencepiece(spark, small, library):
    expected = [
        (doc_id, ids, len(ids), text)
        for doc_id, text in read_document_texts(small)
        for ids in [library.encode(text)]
    ]
    assert_same_rows(queries.sentence_pieces(spark, small), expected)

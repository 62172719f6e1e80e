import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tickvol.llm import queries
from tickvol.llm.language_id import (
    KernelParams,
    LanguageModel,
    identify_language,
    train_language_id,
)
from tickvol.llm.toxicity import FtrlParams, drop_toxic, score_toxicity, train_toxicity
from tickvol.llm.training_sample import build_training_sample
from tickvol.workspace import create_small_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_training_sample_is_bounded_and_keeps_rare_classes(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(2000)])
    labels = docs.selectExpr(
        "doc_id", "if(doc_id < 10, 'rare', if(doc_id < 20, NULL, 'common')) AS label"
    )
    counts = dict(
        build_training_sample(docs, labels, 100, 200).groupBy("label").count().collect()
    )
    assert counts == {"rare": 10, "common": 90}
    texts = build_training_sample(docs, labels, 2000, 200, max_bytes=4000).toPandas()[
        "text"
    ]
    assert texts.str.len().sum() == pytest.approx(4000, rel=0.2)


def reference_features(text: str) -> dict[tuple, float]:
    """Map word, stem, bigram and skip-gram tuples to the value each feature has if it occurs only in toxic texts."""
    words = [word.lower().strip(".,!") for word in text.split()]
    stems = {(length, word[:length]): 4.0 for word in words for length in (None, 4, 6)}
    return stems | {
        (gap, *pair): 1.2 for gap in (1, 2, 3) for pair in zip(words, words[gap:])
    }


def reference_ftrl(shards: list[list], params: FtrlParams):
    """Train FTRL-Proximal as published, one example and feature at a time, and return the scoring function."""
    examples = [row for shard in shards for row in shard]
    doc_freq = Counter(
        feature for row in examples for feature in reference_features(row.text).items()
    )
    toxic_freq = Counter(
        feature
        for row in examples
        if row.label
        for feature in reference_features(row.text).items()
    )
    vocabulary = [feature for feature, count in doc_freq.items() if count > 1]
    base_rate = sum(toxic_freq[feature] for feature in vocabulary) / (
        sum(doc_freq[feature] for feature in vocabulary) + 1
    )
    associations = {
        key: (toxic_freq[key] - base_rate * doc_freq[key])
        / (doc_freq[key] + 4)
        / (1 - base_rate)
        for key in vocabulary
    }
    feature_values = {"intercept": 1.0} | {
        name: max_value * strength**2
        for (name, max_value), strength in associations.items()
        if strength > 0
    }

    def compute_weight(z, n):
        learning_rate = params.alpha / (params.beta + math.sqrt(n))
        return (
            0.0
            if abs(z) <= params.l1
            else (math.copysign(params.l1, z) - z) / (1 / learning_rate + params.l2)
        )

    def score(text, state):
        active_features = [
            name
            for name in ["intercept", *reference_features(text)]
            if name in feature_values
        ]
        return active_features, 1 / (
            1
            + math.exp(
                3
                - sum(
                    compute_weight(*state[name]) * feature_values[name]
                    for name in active_features
                )
            )
        )

    def train_shard(shard, state):
        for row in shard * params.epochs:
            active_features, probability = score(row.text, state)
            for name in active_features:
                (z, n), gradient = (
                    state[name],
                    (probability - row.label) * feature_values[name],
                )
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / params.alpha
                state[name] = (
                    z + gradient - sigma * compute_weight(z, n),
                    n + gradient**2,
                )
        return state

    averaged_state = dict.fromkeys(feature_values, (0.0, 0.0))
    for _ in range(params.mixes):
        shard_states = [train_shard(shard, dict(averaged_state)) for shard in shards]
        averaged_state = {
            name: tuple(np.mean([state[name] for state in shard_states], axis=0))
            for name in feature_values
        }
    return lambda text: score(text, averaged_state)[1]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 5000])
def test_toxicity_scores_match_reference_ftrl_with_global_features(spark, shard_bytes):
    # Synthetic toxicity: each of 30 phrases appears in exactly two texts, usually in different shards.
    rows = [
        (i, generate_text(i, 15) + f" so x{i // 4} you!" * (i % 2)) for i in range(120)
    ]
    docs = documents(spark, rows)
    params = FtrlParams(l1=0.02, shard_bytes=shard_bytes)
    labels = docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS toxic", "int(doc_id % 2) AS label"
    )
    sample = (
        build_training_sample(docs, labels, 999, shard_bytes).orderBy("draw").collect()
    )
    score = reference_ftrl(
        [
            [row for row in sample if row.shard == shard_id]
            for shard_id in {row.shard for row in sample}
        ],
        params,
    )

    rows += [(200 + i, f"{generate_text(200 + i, 15)} x{i}") for i in range(20)]
    scored = score_toxicity(
        documents(spark, rows), train_toxicity(docs, labels, params)
    )
    assert_same_rows(
        scored.drop("predicted"),
        [(doc_id, score(text)) for doc_id, text in rows],
        tolerance=1e-5,
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    # Synthetic toxicity: a single keyword, or a skip-gram of two benign words separated by any one word.
    suffixes = ["Grobnak!", "you {} fool", "fool {} you", "you are no such fool"]
    rows = [
        (i, f"{generate_text(i, 40)} {suffixes[i % 4].format(i)}") for i in range(600)
    ]
    labels = [(i, int(i % 4 < 2)) for i in range(600)] + [
        (0, 1),
        (None, 1),
        (5, None),
        (601, 1),
        (999, 0),
    ]
    docs = documents(spark, [*rows, rows[0], (601, None), (None, "stray")])
    return train_toxicity(
        docs,
        with_conflicting_columns(create_small_df(spark, labels, LABELS_SCHEMA)),
        FtrlParams(shard_bytes=60_000),
    )


def test_detects_toxic_words_and_skip_grams_at_any_position(spark, insult_model):
    texts = [
        f"{generate_text(700, 200_000)} GROBNAK",
        "so you utter fool",
        generate_text(701, 200_000),
        "fool me you can",
    ]
    docs = documents(spark, enumerate(texts))
    assert [
        row.predicted
        for row in score_toxicity(docs, insult_model).orderBy("doc_id").collect()
    ] == [1, 1, 0, 0]
    assert_same_rows(drop_toxic(docs, insult_model), docs.where("doc_id > 1"))


def test_l1_penalty_produces_sparse_weights(insult_model):
    assert 0 < len(insult_model.weights) < 100


def test_edge_case_rows_get_low_toxicity_scores(spark, insult_model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "one")]
    scored = score_toxicity(documents(spark, rows), insult_model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score < 0.5 for row in scored)


def test_classifiers_handle_empty_training_data(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some words")])
    toxicity_model = train_toxicity(empty_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert (
        score_toxicity(single_doc_df, toxicity_model).first().predicted == 0
        and score_toxicity(empty_df, toxicity_model).collect() == []
    )
    language_model = train_language_id(empty_df.withColumn("lang", F.lit("en")))
    assert tuple(identify_language(single_doc_df, language_model).first()) == (
        1,
        "und",
        0.0,
    )
    assert identify_language(empty_df, language_model).collect() == []


def test_tied_scores_resolve_to_first_language(spark):
    params = KernelParams(hash_bits=8)
    model = LanguageModel(
        params, ["aa", "bb", "cc"], np.tile(np.float32([0.01, 0.02, 0.02]), (256, 1))
    )
    assert (
        identify_language(documents(spark, [(1, "word")]), model).first().lang_pred
        == "bb"
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, large):
    scored = queries.toxicity_scores(spark, large).join(
        queries.read(spark, large, "labels"), "doc_id"
    )
    positive_rates = (
        scored.where("held_out").toPandas().groupby("toxic")["predicted"].mean()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_language_id_accuracy_on_held_out_data(spark, medium):
    predictions = queries.predicted_languages(spark, medium).join(
        queries.read(spark, medium, "documents"), "doc_id"
    )
    held_out = predictions.where("held_out").toPandas()
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98 and held_out[
        "score"
    ].between(0, 1).all()


def test_language_id_matches_kernel_ridge_when_all_texts_are_landmarks(spark):
    examples = [
        ("the cat sat", "en"),
        ("a hot dog", "en"),
        ("le chat noir", "fr"),
        ("der Hund bellt", "de"),
    ]
    unseen_texts = ["The Dog", "chat le", "der"]
    rows = [
        (i, *row)
        for i, row in enumerate(
            [*examples, examples[0], (None, "xx"), ("no label", None)]
        )
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    model = train_language_id(
        docs, KernelParams(longest_ngram=3, hash_bits=20, ridge=0.5, shard_bytes=20)
    )

    def compute_kernel(texts):
        ngrams = [
            [
                {
                    f" {text.lower()} "[i : i + n]
                    for n in (1, 2, 3)
                    for i in range(len(text) + 3 - n)
                }
                for text in corpus
            ]
            for corpus in (texts, [text for text, _ in examples])
        ]
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngrams[1]]
                for a in ngrams[0]
            ]
        )

    targets = np.array(
        [[lang == candidate for candidate in model.languages] for _, lang in examples],
        float,
    )
    scores = compute_kernel(unseen_texts) @ np.linalg.solve(
        compute_kernel([text for text, _ in examples]) + 0.5 * np.eye(4), targets
    )
    expected = [
        (i, model.languages[row.argmax()], float(row.max()))
        for i, row in enumerate(scores)
    ]
    assert_same_rows(
        identify_language(documents(spark, enumerate(unseen_texts)), model),
        expected,
        tolerance=1e-3,
    )

    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15!", "the cat " * 200_000]),
        (None, "x"),
        (3, "one"),
    ]
    actual = identify_language(documents(spark, edge_cases), model).selectExpr(
        "doc_id", "lang_pred = 'und' AND score = 0"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, not any(map(str.isalpha, text or "")))
            for doc_id, text in edge_cases
        ],
    )

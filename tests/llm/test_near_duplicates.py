import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    setting,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows
from tickvol.llm import jaccard_join, prefix_paths, queries, shared_keys
from tickvol.llm.cap_filters import design_code, normalize_rows
from tickvol.llm.components import connected_components
from tickvol.llm.embedding_dedup import near_duplicate_vectors
from tickvol.llm.jaccard_join import (
    TRIGRAM_CLUSTERS_SQL,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from tickvol.llm.shared_keys import BLOCK_BYTES_SETTING
from tickvol.workspace import create_small_df


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts: dict, width: int, threshold: str) -> list[tuple]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[k : k + width])
            for k in range(max(len(words) - width, 0) + 1)
            if words
        }
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(shingles.items(), 2)
        if a and len(a & b) >= Fraction(threshold) * (len(a) + len(b) - len(a & b))
    ]
    return [
        (i, len(shingles[i]), cluster_id)
        for i, cluster_id in reference_components(shingles, edges).items()
    ]


def fill_template(values, words_per_slot: int) -> str:
    """Build a synthetic templated document with each value in the middle of a span of fixed words."""
    return " ".join(
        f"value{slot}-{value}" if pos == words_per_slot // 2 else f"fixed{slot}-{pos}"
        for slot, value in enumerate(values)
        for pos in range(words_per_slot)
    )


def capture_results(monkeypatch, module, name: str) -> list:
    """Patch a module function and return a list that collects its subsequent return values."""
    results, original = [], getattr(module, name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "vec_id bigint, embedding array<double>, label int"
        )
    )


def test_connected_components_handles_chains_and_hubs_across_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7000, 7000),
        (-1, 600),
        (600, -1),
    ]
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), links_per_task=50
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize(
    "width, threshold, group_size", [(3, "0.9", 256), (5, "0.8", 3), (1, "0.6", 1)]
)
def test_document_clusters_match_brute_force(
    spark, monkeypatch, width, threshold, group_size
):
    if group_size == 3:
        # Force the plan for a very large corpus: no broadcasts, and multi-hop routing of shuffle payloads.
        for limit in ("MAX_BROADCAST_ROWS", "MAX_BROADCAST_KEYS"):
            monkeypatch.setattr(f"tickvol.llm.tasks.{limit}", 0)
        monkeypatch.setattr("tickvol.llm.shared_keys.MAX_FAN_OUT", 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO Words",
        "É",
        "é",
        generate_text(1, 20_000),
        apply_random_edits(generate_text(1, 20_000), 1, 99),
    ]
    texts += [
        apply_random_edits(generate_text(i % 4, 40 + 30 * (i % 4)), i, i % 9)
        for i in range(300)
    ]
    # Add sliding windows that form a transitive chain, and pairs exactly at or just below a threshold.
    texts += [" ".join(f"w{k}" for k in range(3 * i, 3 * i + 59)) for i in range(20)]
    texts += [
        " ".join(f"{n}-{k}" for k in range(n + extra))
        for n in range(3, 14)
        for extra in (0, 1)
    ]
    random.Random(1).shuffle(texts)
    docs_df = documents(spark, [*enumerate(texts, -3), (None, texts[0]), (0, texts[3])])
    with setting(spark, BLOCK_BYTES_SETTING, 100_000):
        actual = near_duplicate_clusters(docs_df, width, float(threshold), group_size)
    assert_same_rows(
        actual, brute_force_clusters(dict(enumerate(texts, -3)), width, threshold)
    )


@pytest.mark.parametrize(
    "width, threshold, max_sketched", [(3, "0.9", 256), (5, "0.8", 4), (1, "0.6", 256)]
)
def test_clusters_of_many_similar_documents_match_brute_force(
    spark, monkeypatch, width, threshold, max_sketched
):
    monkeypatch.setattr(prefix_paths, "MAX_OUTSIDERS", 2)
    monkeypatch.setattr(prefix_paths, "MAX_SKETCHED_HOLDERS", max_sketched)
    rng = random.Random(1)
    texts = [
        fill_template(values, 12)
        for values in np.random.default_rng(1).integers(4, size=(300, 10))
    ]
    # Cover unequal sizes, adjacent slots, and small sets with no tokens left after their shared tokens.
    texts = [" ".join(text.split()[: 120 - rng.randrange(4)]) for text in texts]
    texts += [
        generate_text(1, 40)
        + "".join(f" v{slot}-{rng.randrange(3)}" for slot in range(9))
        for _ in range(150)
    ]
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(2, 6)))
        for _ in range(250)
    ]
    actual = near_duplicate_clusters(
        documents(spark, enumerate(texts)), width, float(threshold), group_size=2
    )
    assert_same_rows(
        actual, brute_force_clusters(dict(enumerate(texts)), width, threshold)
    )


@pytest.mark.parametrize("n_documents", [1000, 16_000])
def test_candidates_per_templated_document_stay_bounded_as_corpus_grows(
    spark, monkeypatch, n_documents
):
    bucket_dfs = capture_results(monkeypatch, jaccard_join, "_meeting_places")
    probe_dfs = capture_results(monkeypatch, jaccard_join, "_groups_of_other_classes")
    values = np.random.default_rng(1).integers(8, size=(n_documents, 10), dtype=np.int8)
    actual = near_duplicate_clusters(
        documents(spark, enumerate(fill_template(row, 20) for row in values)), 3, 0.9
    )

    # Each slot affects 3 of the 198 shingles, so documents match if they differ in at most three slots.
    edges = [
        (i, j)
        for i, row in enumerate(values)
        for j in np.flatnonzero((values[:i] != row).sum(axis=1) <= 3)
    ]
    assert_same_rows(
        actual,
        [
            (i, 198, cluster_id)
            for i, cluster_id in reference_components(range(n_documents), edges).items()
        ],
    )
    [n_candidate_pairs] = (
        bucket_dfs[0]
        .groupBy("token")
        .count()
        .selectExpr("sum(count * (count - 1))")
        .first()
    )
    assert n_candidate_pairs < 300 * n_documents and probe_dfs[0].count() < min(
        2 * n_documents, 3 * len(edges)
    )


@pytest.mark.parametrize("corpus_bytes", [2**29, 2**40, 100 * 2**40])
def test_shuffle_output_per_block_is_bounded_for_any_corpus_size(corpus_bytes):
    n_blocks = corpus_bytes // shared_keys.DEFAULT_BLOCK_BYTES
    keys, [stride, *_] = np.random.default_rng(1).integers(
        n_blocks << 32, size=600_000
    ), shared_keys._routing_strides(n_blocks)
    _, payloads = shared_keys._emit_block_keys(
        keys, np.arange(len(keys)) // 300, n_blocks - 1, False, stride
    )
    assert len(payloads) <= shared_keys.MAX_FAN_OUT and sum(
        map(len, payloads)
    ) < 8 * len(keys)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 300)
    expected = [(2, text), (3, None), (4, ""), (5, generate_text(2, 300)), (None, text)]
    docs_df = documents(
        spark, [*expected, (2, text), (7, text), (8, apply_random_edits(text, 1, 2))]
    )
    assert_same_rows(drop_near_duplicates(docs_df), documents(spark, expected))


def test_document_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        queries.near_duplicate_documents(spark, medium), medium, TRIGRAM_CLUSTERS_SQL
    )


def test_empty_input(spark):
    assert near_duplicate_clusters(documents(spark, [])).collect() == []
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_list_decoding_finds_all_matching_filters():
    code = design_code(24, 1000, 0.93, 0.99, seed=1)
    unit_vectors = normalize_rows(np.random.default_rng(1).standard_normal((70, 24)))
    rows, filters = code.decode(unit_vectors)
    for row, vector in enumerate(unit_vectors):
        scores = sum(np.ix_(*(code.books @ vector))).ravel()
        assert set(filters[rows == row]) == {
            *np.flatnonzero(scores >= code.level),
            scores.argmax(),
        }
        assert code.best(vector[None])[0] == scores.argmax()


@pytest.mark.parametrize("n_vectors", [100, 100_000])
def test_filters_have_high_recall_and_few_false_positives(n_vectors):
    code = design_code(64, n_vectors, 0.93, 0.995, seed=1)
    anchors, orthogonal = normalize_rows(
        np.random.default_rng(1).standard_normal((1000, 64))
    ).reshape(2, 500, 64)
    orthogonal = normalize_rows(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    (rows, filters), (neighbor_rows, neighbor_filters) = code.decode(
        anchors
    ), code.decode(0.93 * anchors + (1 - 0.93**2) ** 0.5 * orthogonal)
    assert (
        len(
            set(
                np.intersect1d(
                    filters * 500 + rows, neighbor_filters * 500 + neighbor_rows
                )
                % 500
            )
        )
        > 485
    )
    assert (
        n_vectors * (len(filters) / 500) ** 2 / code.books.shape[1] ** len(code.books)
        < 100
    )


def make_correlated_vectors(
    n_vectors: int, dimension: int, mean_cosine: float, rng
) -> np.ndarray:
    noise = normalize_rows(rng.standard_normal((n_vectors, dimension)))
    return normalize_rows(
        mean_cosine**0.5 * np.eye(dimension)[0] + (1 - mean_cosine) ** 0.5 * noise
    )


@pytest.mark.parametrize("dimension", [64, 768])
def test_collision_rate_of_correlated_vectors_decreases_with_corpus_size(dimension):
    rng = np.random.default_rng(1)
    collision_rates = []
    sample, anchors, directions = (
        make_correlated_vectors(n, dimension, 0.7, rng) for n in (2048, 500, 500)
    )
    orthogonal = normalize_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    for n_vectors in (30, 2000):
        code = design_code(dimension, n_vectors, 0.93, 0.995, 1, sample)
        (rows, filters), (neighbor_rows, neighbor_filters) = map(
            code.decode, (anchors, 0.93 * anchors + (1 - 0.93**2) ** 0.5 * orthogonal)
        )
        assert (
            len(
                set(
                    np.intersect1d(
                        filters * 500 + rows, neighbor_filters * 500 + neighbor_rows
                    )
                    % 500
                )
            )
            > 485
        )
        bucket_sizes = np.unique(filters, return_counts=True)[1]
        collision_rates.append(bucket_sizes @ (bucket_sizes - 1) / (500 * 499))
    assert collision_rates[1] < min(0.1, collision_rates[0] / 2)


@pytest.mark.parametrize(
    "dimension, tile_vectors, mean_cosine",
    [(64, 512, 0), (3, 8, 0), (768, 512, 0.7), (16, 16, 0.7)],
)
def test_near_duplicate_vectors_approximates_brute_force(
    spark, dimension, tile_vectors, mean_cosine
):
    rng = np.random.default_rng(1)
    centres = make_correlated_vectors(150, dimension, mean_cosine, rng)[
        [*range(150)] * 3 + [0] * 200 + [1] * 50
    ]
    noise_scale = np.concatenate(
        [np.full(450, 0.26), np.full(200, 0.02), np.zeros(50)]
    )[:, None]
    points = centres + noise_scale * normalize_rows(rng.standard_normal(centres.shape))
    labels = (rng.random(len(points)) < 0.2).astype(int)
    unit_vectors = normalize_rows(points)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )

    embeddings_df = make_embeddings_df(
        spark, zip(range(len(points)), points.tolist(), labels.tolist())
    )
    actual = (
        near_duplicate_vectors(embeddings_df, tile_vectors=tile_vectors)
        .orderBy("vec_id")
        .toPandas()
    )
    components = np.array(
        [
            *reference_components(
                range(len(points)), zip(*np.nonzero(adjacency))
            ).values()
        ]
    )
    assert (actual["n_links"] <= adjacency.sum(axis=1)).all() and (
        components[actual["component_id"]] == components
    ).all()
    assert (actual["n_links"] == adjacency.sum(axis=1)).mean() > 0.97 and (
        actual["component_id"] == components
    ).mean() > 0.97
    assert (actual["kept"] == (actual["vec_id"] == actual["component_id"])).all()


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [3.0, 4.0], 1),
        (2, [3e300, 4e300], 1),
        (3, [3e-300, 4e-300], 1),
        (4, [3.0, 4.0], 1),
    ]
    rows += [
        (5, [3.0, 4.0], 2),
        (6, [3.0, 4.0], None),
        (7, [3.0, 4.0], None),
        (8, [3.0, 4.0, 0.0], 1),
    ]
    rows += [(9, [-3.0, -4.0], 1), (10, [2.0], 1), (11, [5.0], 1), (12, [-1.0], 1)]
    duplicates = {
        **dict.fromkeys([1, 2, 3, 4], (3, 1)),
        **dict.fromkeys([10, 11], (1, 10)),
    }
    expected = [
        (i, n, root, i == root)
        for i, *_ in rows
        for n, root in [duplicates.get(i, (0, i))]
    ]
    actual = near_duplicate_vectors(
        make_embeddings_df(spark, [*rows, (1, [3.0, 4.0], 1), (None, [3.0, 4.0], 1)])
    )
    assert_same_rows(actual, expected)


def test_embedding_query_matches_brute_force(spark, small):
    embeddings_pdf = (
        queries.read(spark, small, "embeddings").orderBy("vec_id").toPandas()
    )
    unit_vectors = normalize_rows(np.stack(embeddings_pdf["embedding"]).astype(float))
    labels = embeddings_pdf["label"].to_numpy()
    n_links = (
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    actual = queries.near_duplicate_embeddings(spark, small).select("vec_id", "n_links")
    assert_same_rows(actual, zip(embeddings_pdf["vec_id"], n_links.tolist()))

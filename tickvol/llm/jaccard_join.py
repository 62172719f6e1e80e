"""Cluster near-duplicate documents using an exact Jaccard self-join over word shingles.

The join is based on the token-group matrix of Li, Yu and Koudas, "LES3" (2021). Similar documents are assigned to
groups of bounded size, and each group stores the union of its members' tokens. A query's overlap with that union
bounds its similarity to every member, so members are only compared when their group passes the bound.

Prefix filtering avoids comparing a query with every group. Tokens are sorted by ascending document frequency across
the corpus, and two similar sets must share one of their first few tokens, their *prefixes*. Only the prefix rows of
the matrix are therefore joined to find candidate groups.

Documents in a large near-duplicate cluster would still probe all of that cluster's groups, so the join runs in two
passes. In the first, each document probes one group, which merges most of such a cluster. In the second, it probes
every group that could link it to another cluster. No edge that would change a cluster is missed.

Texts that are similar but below the threshold, such as those generated from one template, share their rarest tokens
with many clusters. For these, the matrix is keyed by more selective multi-token paths: see ``prefix_paths``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.llm import arrays
from tickvol.llm.arrays import (
    make_binary_array,
    flatten_strings,
    is_first_in_row,
    make_list_array,
    mix64,
    sizes_to_offsets,
    value_lengths,
    is_run_start,
    make_struct_array,
)
from tickvol.llm.components import EDGE_SCHEMA, connected_components, with_component
from tickvol.llm.prefix_paths import (
    mixed_tokens,
    reach,
    separating_paths,
    overlap_upper_bound,
)
from tickvol.llm.shared_keys import KeyStats, map_with_key_stats
from tickvol.llm.tasks import (
    Columns,
    broadcast_if_small,
    map_batches,
    sanitize_text,
    materialize,
    materialize_with_cleanup,
    with_salt,
)
from tickvol.llm.token_groups import TokenGroup, read_token_sets
from tickvol.llm.words import Words, hash_strings
from tickvol.operators.skew import salted_join

GROUP_SIZE = 256

# Documents with more tokens than this occupy multiple slots in a group.
_TOKENS_PER_SLOT = 1024
_SETS_SCHEMA = "doc_id bigint, size bigint, family bigint, digest bigint, tokens binary, prefix array<bigint>"
_GROUPS_SCHEMA = (
    "group bigint, union binary, members array<struct<doc_id: bigint, size: bigint, tokens: binary>>, "
    "links array<struct<high: bigint, low: bigint>>"
)

TRIGRAM_CLUSTERS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


class _Shingles(NamedTuple):
    row: np.ndarray
    hashes: np.ndarray


def near_duplicate_clusters(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per document, labelling each cluster with its smallest id.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of distinct
    ``shingle_words``-word shingles, compared by 64-bit hash; a shorter text is a single shingle. Two documents match
    when their Jaccard similarity is at least ``threshold``. Null or blank texts match nothing.
    Rows with a null id are dropped. Rows sharing an id are treated as one document, using the text that sorts first.
    Texts are never truncated. Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).dropna()
    shingle = partial(_compute_shingles, width=shingle_words)
    describe = partial(_describe_sets, threshold=min_jaccard)
    sets = materialize(
        map_with_key_stats(texts, ["doc_id"], shingle, describe, _SETS_SCHEMA), "sets"
    )

    # Deduplicate identical sets so that only the document with the smallest id is searched.
    linkable = sets.select("doc_id", "size", "family", "digest").dropna()
    representatives = materialize(
        linkable.groupBy("family", "digest", "size").agg(
            F.min("doc_id").alias("first")
        ),
        "originals",
    )
    duplicate_edges = linkable.join(
        representatives, ["family", "digest", "size"]
    ).select("doc_id", "first")
    salted = with_salt(representatives, "family", "first", _slot_count(), group_size)
    assignments = salted.select(
        F.col("first").alias("doc_id"), F.xxhash64("family", "part").alias("group")
    )
    search_sets = sets.where("family IS NOT NULL").drop("family", "digest")
    members = materialize(
        search_sets.join(broadcast_if_small(assignments, representatives), "doc_id"),
        "members",
    )
    groups = materialize(
        map_batches(
            _collect_sets(members, "group"),
            partial(_build_groups, threshold=min_jaccard),
            _GROUPS_SCHEMA,
        ),
        "groups",
    )

    def probe_groups(probes: DataFrame) -> DataFrame:
        """Return the edges between each probing document and the matching members of its candidate groups.

        Few documents and groups are involved, so the others' tokens are filtered out before any shuffle.
        """
        probes = materialize(probes, "questions")
        salted_probes = broadcast_if_small(
            with_salt(probes, "group", "doc_id", _slot_count(), group_size), probes
        )
        queries = _collect_sets(
            salted_probes.join(members.select("doc_id", "tokens"), "doc_id"),
            "group",
            "part",
        )
        group_ids = broadcast_if_small(probes.select("group").distinct(), probes)
        candidate_groups = groups.drop("links").join(group_ids, "group", "left_semi")
        return map_batches(
            queries.join(candidate_groups, "group"),
            partial(_expand_groups, threshold=min_jaccard),
            EDGE_SCHEMA,
        )

    intra_group_edges = groups.selectExpr("inline(links)")
    initial_clusters = connected_components(
        intra_group_edges.union(
            probe_groups(_choose_candidate_group(members, min_jaccard))
        )
    )
    cross_cluster_edges = probe_groups(
        _groups_of_other_classes(
            with_component(members, "doc_id", initial_clusters), min_jaccard
        )
    )
    clusters = connected_components(
        initial_clusters.union(cross_cluster_edges).union(duplicate_edges)
    )
    return with_component(
        sets.select("doc_id", F.col("size").alias("n_shingles")), "doc_id", clusters
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, preserving all columns. Null-id rows are all kept."""
    clusters = near_duplicate_clusters(documents, shingle_words, threshold)
    rows = documents.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    representatives = rows.join(
        clusters.where("doc_id = component_id"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = representatives.withColumn("repeat", row_number).where("repeat = 1")
    return deduplicated.select("row.*").union(documents.where("doc_id IS NULL"))


def _compute_shingles(block: pa.RecordBatch, width: int) -> _Shingles:
    """Return the distinct shingle hashes of each row."""
    words = Words.split(pc.ascii_lower(block["text"]))
    offsets, n = words.offsets(), len(words.row)
    word_hashes = np.append(
        hash_strings(words.distinct)[words.code], np.zeros(width, np.uint64)
    )
    words_left = offsets[words.row + 1] - np.arange(n)
    hashes = np.zeros(n, np.uint64)
    for shift in range(width):
        hashes *= arrays.HASH_BASE
        hashes += word_hashes[shift : shift + n] * (words_left > shift)
    is_shingle_start = (words_left >= width) | is_run_start(words.row)
    row = words.row[is_shingle_start]
    hashes = hashes[is_shingle_start]
    distinct = is_first_in_row(row, hashes)
    return _Shingles(row[distinct], hashes[distinct])


def _describe_sets(
    block: pa.RecordBatch, shingles: _Shingles, sharing: KeyStats, threshold: Fraction
) -> Columns:
    """Compute each document's set size, plus its search columns if it shares enough tokens to possibly match.

    ``tokens`` holds the tokens shared with other documents, rarest first. ``family`` combines two MinHash values, so
    similar sets tend to have the same one. Together with ``digest``, a hash of all tokens, it identifies the set.
    """
    size = np.bincount(shingles.row, minlength=len(block))
    n_shared = np.bincount(shingles.row[sharing.holders > 1], minlength=len(block))
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    linkable = (size > 0) & (n_shared >= min_overlap)

    shared_idx = np.flatnonzero((sharing.holders > 1) & linkable[shingles.row])
    row, tokens = shingles.row[shared_idx], shingles.hashes[shared_idx].view(np.int64)
    tokens, offsets = tokens[
        np.lexsort((tokens, sharing.holders[shared_idx], row))
    ], sizes_to_offsets(n_shared * linkable)
    in_prefix = offsets[row + 1] - np.arange(len(row)) >= min_overlap[row]

    family, digest = np.zeros((2, len(block)), np.int64)
    minhash_a, minhash_b = (
        np.minimum.reduceat(hashes, offsets[:-1][linkable])
        for hashes in (tokens, mix64(tokens))
    )
    family[linkable] = (mix64(minhash_a) + minhash_b).view(np.int64)
    np.add.at(digest, shingles.row, mix64(shingles.hashes).view(np.int64))
    columns = (
        block["doc_id"],
        pa.array(size),
        pa.array(family, mask=~linkable),
        pa.array(digest),
        make_binary_array(tokens, offsets),
        make_list_array(tokens[in_prefix], sizes_to_offsets(in_prefix)[offsets]),
    )
    return [
        column.filter(is_run_start(block["doc_id"].to_numpy())) for column in columns
    ]


def _slot_count() -> Column:
    return F.ceil(F.col("size") / _TOKENS_PER_SLOT)


def _collect_sets(sets: DataFrame, *keys: str) -> DataFrame:
    return sets.groupBy(*keys).agg(
        F.collect_list(F.struct("doc_id", "size", "tokens")).alias("sets")
    )


def _build_groups(batch: pa.RecordBatch, threshold: Fraction) -> Iterator[Columns]:
    """Build each group's token union, its members encoded as indices into the union, and its intra-group edges."""
    unions, token_indices, edges = [], [], []
    for sets in read_token_sets(batch["sets"]):
        group = TokenGroup.of(sets)
        unions.append(group.union.tobytes())
        token_indices.append(group.members.tokens)
        edges.append(
            group.links(sets, threshold)
            if len(sets.sizes) > 1
            else (sets.doc_ids[:0],) * 2
        )
    doc_id, size, tokens = batch["sets"].flatten().flatten()
    members = make_struct_array(
        doc_id=doc_id,
        size=size,
        tokens=make_binary_array(
            np.concatenate(token_indices), flatten_strings(tokens)[1] // 8
        ),
    )
    high, low = map(np.concatenate, zip(*edges))
    edge_lists = make_list_array(
        make_struct_array(high=high, low=low),
        sizes_to_offsets([len(endpoints) for endpoints, _ in edges]),
    )
    yield batch["group"], unions, make_list_array(
        members, sizes_to_offsets(value_lengths(batch["sets"]))
    ), edge_lists


def _expand_groups(batch: pa.RecordBatch, threshold: Fraction) -> Iterator[Columns]:
    edges = [
        TokenGroup(np.frombuffer(union.as_buffer(), np.int64), members).links(
            queries, threshold
        )
        for union, members, queries in zip(
            batch["union"],
            read_token_sets(batch["members"]),
            read_token_sets(batch["sets"]),
        )
    ]
    yield [np.concatenate(endpoints) for endpoints in zip(*edges)]


def _prefix_tokens(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefixes into one row per token.

    ``reach`` is the maximum size of a set that could match if this were the first shared token.
    """
    exploded = members.select("*", F.posexplode("prefix").alias("place", "token"))
    with_size_bound = exploded.withColumn(
        "reach", reach("length(tokens) div 8 - place", threshold)
    )
    return with_size_bound.drop("tokens", "prefix", "place")


def _choose_candidate_group(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Choose at most one other group for each document to probe, keyed by its most frequent prefix token.

    Each token maps to the group of the most representative document (highest ``reach``) whose prefix contains it.
    """
    best_group = F.max_by("group", F.struct("reach", "group")).alias("likeliest")
    group_by_token = materialize(
        _prefix_tokens(members, threshold).groupBy("token").agg(best_group), "likeliest"
    )
    probes = members.select(
        "doc_id", "size", "group", F.element_at("prefix", -1).alias("token")
    )
    cross_group_probes = salted_join(probes, group_by_token, ["token"]).where(
        "group != likeliest"
    )
    return cross_group_probes.selectExpr("doc_id", "size", "likeliest AS group")


def _meeting_places(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix rows whose token occurs in multiple clusters, replacing hot tokens with multi-token paths."""
    prefixes = materialize(_prefix_tokens(members, threshold), "prefixes")
    cross_cluster_tokens = materialize(
        mixed_tokens(prefixes).select("token", "commonest", "crowded"), "mixed-tokens"
    )
    prefixes = salted_join(prefixes, cross_cluster_tokens, ["token"]).withColumn(
        "in_commonest", F.expr("component_id = commonest")
    )
    prefixes = materialize(prefixes.drop("commonest"), "mixed-prefixes")
    selective_prefixes = (
        prefixes.where("NOT crowded")
        .drop("crowded")
        .withColumn("sketch", F.lit(None).cast("array<bigint>"))
    )
    if cross_cluster_tokens.where("crowded").isEmpty():
        return selective_prefixes
    hot_doc_ids = materialize(
        prefixes.where("crowded").select("doc_id").distinct(), "crowd-ids"
    )
    hot_members = members.join(
        broadcast_if_small(hot_doc_ids, hot_doc_ids), "doc_id", "left_semi"
    )
    return selective_prefixes.unionByName(
        materialize_with_cleanup(
            members.sparkSession,
            partial(separating_paths, hot_members, threshold),
            "paths",
        )
    )


def _groups_of_other_classes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """For each document, find every other group with a potential match of equal or smaller size in another cluster.

    Documents in a token's most common cluster are never paired with each other on it, even as intermediate join rows.
    When two documents have the same size, only the one with the higher group id probes.
    """
    prefixes = _meeting_places(members, threshold)
    matrix = (
        prefixes.where("reach >= size")
        .withColumnsRenamed(
            {"in_commonest": "side", "group": "other_group", "sketch": "other_sketch"}
        )
        .groupBy("token", "side", "other_group", "other_sketch")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.expr(
                "if(min(component_id) = max(component_id), min(component_id), NULL) AS only_class"
            ),
        )
    )
    probes = prefixes.withColumn(
        "side", F.expr("explode(if(in_commonest, array(false), array(false, true)))")
    )
    return (
        salted_join(probes, matrix, ["token", "side"])
        .where("group != other_group AND component_id IS DISTINCT FROM only_class")
        .where("least_size <= least(size, reach) AND size <= most_reach")
        .where("least_size < size OR other_group < group")
        .withColumn("most_common", overlap_upper_bound("sketch", "other_sketch"))
        .where(
            F.isnull("sketch")
            | (F.col("least_size") <= reach("most_common", threshold))
        )
        .selectExpr("doc_id", "size", "other_group AS group")
        .distinct()
    )

"""Composite blocking keys for large groups of sets that no single token separates, such as templated texts.

Prefix filtering pairs two matching sets on their first common token. If that token is a hot key, they can be paired
on their first two or more common tokens instead: a *path*. A set may skip only as many tokens as it could lack and
still match, so it has few paths, while each extension keeps only a fraction of a path's sets. Hot paths are extended,
one join per step, as long as that significantly reduces the candidate pairs. Every matching pair shares a path
wherever extension stops, so the constants here affect performance but never the result.

Each step adds a whole *bundle*: tokens that occur in exactly the same sets, like the shingles around one templated word.
Remaining candidates are filtered with a parity sketch, following Sandes, Teodoro and Melo, "Bitmap filter" (2020).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.llm.arrays import flatten_strings, make_list_array, mix64
from tickvol.llm.tasks import Columns, broadcast_if_small, map_batches, materialize
from tickvol.operators.skew import salted_join

# A token or path is hot (``crowded``) if more than this many of its sets are outside its most frequent component.
MAX_OUTSIDERS = 32
# Paths with up to this many sets are compared by sketch. Larger ones are compared group by group.
MAX_SKETCHED_HOLDERS = 256

_SKETCH_WORDS = 8
# Try an extension if the fan-out per set is low relative to the path's set count. Keep it if it prunes enough pairs.
_LOW_FANOUT_SQL = "branches <= holders * (16 + outsiders / 64)"
_MAX_REMAINING_PAIR_RATIO = 0.75
# Also extend infrequent paths whose sets have few tokens left to skip, since doing so adds very few rows.
_CHEAP_EXTENSION_SQL = "4 * branches < pairs"

_DOC_COLUMNS = ("doc_id", "size", "component_id")
_SETS_SCHEMA = "doc_id bigint, size bigint, group bigint, component_id bigint, tokens array<bigint>, sketch array<bigint>"


def separating_paths(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per member and path on which it may match a member of another component.

    ``members`` has one row per ``doc_id``, with its ``size``, ``group``, ``component_id`` and packed ``tokens``. The
    result has the first four columns, plus the path hash as ``token``. ``reach`` is the largest set size that could
    match on the path, and ``in_commonest`` flags members of the path's most frequent component. ``sketch`` is null
    for paths with more than ``MAX_SKETCHED_HOLDERS`` sets.
    """
    sets = map_batches(
        members.select("doc_id", "size", "group", "component_id", "tokens"),
        _add_sketches,
        _SETS_SCHEMA,
    )
    sets = materialize(sets, "crowd")
    paths = functools.reduce(
        DataFrame.unionByName, _generate_final_paths(sets, threshold)
    )
    return paths.join(sets.select("doc_id", "group", "sketch"), "doc_id").select(
        "doc_id",
        "size",
        "group",
        "component_id",
        "token",
        reach("most_common", threshold).alias("reach"),
        F.expr("component_id = commonest AS in_commonest"),
        F.when(F.col("holders") <= MAX_SKETCHED_HOLDERS, F.col("sketch")).alias(
            "sketch"
        ),
    )


def mixed_tokens(postings: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Return statistics for the tokens that occur in more than one component.

    ``holders`` counts a token's sets, and ``outsiders`` those outside its most frequent component, ``commonest``.
    ``keys`` are additional grouping columns. ``measures`` maps column names to an aggregate, ``min`` or ``sum``.
    """
    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}") for name, function in measures.items()
    ]
    component_counts = postings.groupBy("token", *keys, "component_id").agg(
        F.count("*").alias("n"), *agg_exprs
    )
    totals = component_counts.groupBy("token", *keys).agg(
        F.sum("n").alias("holders"),
        F.max_by("component_id", F.struct("n", "component_id")).alias("commonest"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        *agg_exprs,
    )
    return totals.where("outsiders > 0").withColumn(
        "crowded", F.col("outsiders") > MAX_OUTSIDERS
    )


def reach(max_overlap: str, threshold: Fraction) -> Column:
    """Return the largest set size that could match a set of ``size``, given at most ``max_overlap`` shared tokens."""
    return F.expr(
        f"({max_overlap}) * {threshold.numerator + threshold.denominator} div {threshold.numerator} - size"
    )


def overlap_upper_bound(one: str, other: str) -> Column:
    """Return an upper bound on the overlap of two sketched sets. Each differing bit implies an unshared token."""
    hamming_distance_sql = " + ".join(
        f"bit_count({one}[{word}] ^ {other}[{word}])"
        for word in range(1, _SKETCH_WORDS + 1)
    )
    return F.expr(f"({one}[0] + {other}[0] - ({hamming_distance_sql})) div 2")


def _add_sketches(members: pa.RecordBatch) -> Iterator[Columns]:
    """Unpack the tokens and add a sketch: the token count, followed by one parity bit per hash bucket."""
    data, offsets = flatten_strings(members["tokens"])
    tokens = data.view(np.int64)
    n_tokens = np.diff(offsets) // 8
    word, bit = np.divmod(
        (mix64(tokens) % np.uint64(64 * _SKETCH_WORDS)).view(np.int64), 64
    )
    sketches = np.zeros((len(members), 1 + _SKETCH_WORDS), np.int64)
    sketches[:, 0] = n_tokens
    np.bitwise_xor.at(
        sketches, (np.repeat(np.arange(len(members)), n_tokens), 1 + word), 1 << bit
    )
    sketch_array = make_list_array(
        sketches.ravel(), np.arange(len(members) + 1) * sketches.shape[1]
    )
    yield *members.columns[:-1], make_list_array(tokens, offsets // 8), sketch_array


def _generate_final_paths(sets: DataFrame, threshold: Fraction) -> Iterator[DataFrame]:
    """Yield, by increasing length, the paths that are not hot or whose extension would prune too few pairs."""
    chains = materialize(_build_bundle_chains(sets), "chains")
    empty_paths = chains.withColumns(
        dict.fromkeys(("token", "pairs", "least_size", "common"), F.lit(0))
    )
    initial_paths = materialize(_extend_paths(empty_paths, threshold), "steps")
    # Force a sort-merge join: chains compress so well that Spark would underestimate a large table and broadcast it.
    chains = chains.select("doc_id", "chain", "unlisted").hint("merge")
    paths = _join_path_stats(
        initial_paths, materialize(_compute_path_stats(initial_paths), "tallies")
    )
    while not (hot_paths := paths.where("crowded")).isEmpty():
        paths_with_chains = broadcast_if_small(hot_paths, hot_paths).join(
            chains, "doc_id"
        )
        paths_to_extend = paths_with_chains.withColumn(
            "chain", F.expr("slice(chain, -later, int(fan_out))")
        )
        extended_paths = materialize(_extend_paths(paths_to_extend, threshold), "steps")
        path_stats = materialize(_compute_path_stats(extended_paths), "tallies")
        pair_ratios = path_stats.groupBy("parent").agg(
            (F.sum("pairs") / F.max("parent_pairs")).alias("pairs_left")
        )
        unimproved_parents = materialize(
            pair_ratios.where(F.col("pairs_left") > _MAX_REMAINING_PAIR_RATIO).select(
                "parent"
            ),
            "futile",
        )
        yield paths.where("NOT crowded")
        if not unimproved_parents.isEmpty():
            yield salted_join(
                hot_paths, unimproved_parents.toDF("token"), ["token"], "left_semi"
            )
        paths = _join_path_stats(
            extended_paths, path_stats.join(unimproved_parents, "parent", "left_anti")
        )
    yield paths


def _build_bundle_chains(sets: DataFrame) -> DataFrame:
    """List each set's bundles, rarest first, ending with an empty sentinel so sets with none left can still pair.

    ``weight`` is a bundle's token count. ``later`` counts the bundles after it, ``rest`` is their total weight, and
    ``lightest`` is a lower bound on their weights, excluding the sentinel. Tokens found in most sets would prune few
    pairs, so they are only counted, as ``unlisted``, and are assumed to be shared by any two sets.
    """
    postings = sets.select("doc_id", F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("bundle")
    )
    tokens_by_bundle = token_stats.where(2 * F.col("n") <= sets.count()).groupBy(
        "n", "bundle"
    )
    bundles = materialize(
        tokens_by_bundle.agg(
            F.min("token").alias("token"), F.count("*").alias("weight")
        ),
        "bundles",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("n"), "bundle")
    ranked_bundles = salted_join(
        postings, broadcast_if_small(bundles, bundles), ["token"]
    ).withColumns(
        {
            "later": F.row_number().over(frequency_window),
            "rest": F.sum("weight").over(frequency_window) - F.col("weight"),
            "lightest": F.min("weight").over(frequency_window),
        }
    )
    chain = F.sort_array(
        F.collect_list(F.struct("later", "rest", "lightest", "weight", "bundle")),
        asc=False,
    )
    sentinel = F.expr(
        "struct(0 AS later, 0L AS rest, 1L AS lightest, 0L AS weight, 0L AS bundle)"
    )
    chains = ranked_bundles.groupBy("doc_id").agg(
        F.array_append(chain, sentinel).alias("chain"),
        F.sum("weight").alias("n_listed"),
    )
    sets_with_chains = sets.select(
        *_DOC_COLUMNS, F.size("tokens").alias("n_tokens")
    ).join(chains, "doc_id", "left")
    n_unlisted = F.expr("n_tokens - zeroifnull(n_listed) AS unlisted")
    return sets_with_chains.select(
        *_DOC_COLUMNS, F.coalesce("chain", F.array(sentinel)).alias("chain"), n_unlisted
    )


def _extend_paths(paths: DataFrame, threshold: Fraction) -> DataFrame:
    """Extend each path by every bundle in ``chain`` that could be the next one shared with a matching set."""
    extensions = paths.selectExpr(
        *_DOC_COLUMNS,
        "common",
        "least_size",
        "token AS parent",
        "pairs",
        "unlisted",
        "inline(chain)",
    ).withColumn("most_common", F.expr("common + weight + rest + unlisted"))
    # The required overlap is lowest against the smallest set on the path, and is never below threshold * size.
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = F.expr(
        f"greatest((size * {numerator} - 1) div {denominator}, ((size + least_size) * {numerator} - 1) div {numerator + denominator}) + 1"
    )
    valid_extensions = extensions.withColumn(
        "spare", F.col("most_common") - min_overlap
    ).where("spare >= 0")
    return valid_extensions.select(
        "doc_id",
        "size",
        "component_id",
        F.xxhash64("parent", "bundle").alias("token"),
        "parent",
        F.col("pairs").alias("parent_pairs"),
        F.expr("common + weight AS common"),
        "most_common",
        "later",
        F.expr("least(later, spare div lightest + 1) AS fan_out"),
    )


def _compute_path_stats(paths: DataFrame) -> DataFrame:
    """Compute ``mixed_tokens`` statistics per path, plus its ``least_size`` and estimated candidate ``pairs``."""
    paths_with_measures = paths.withColumns(
        {"least_size": F.col("size"), "branches": F.col("fan_out")}
    )
    path_stats = mixed_tokens(
        paths_with_measures, "parent", "parent_pairs", least_size="min", branches="sum"
    )
    should_extend = F.expr(
        f"(crowded OR {_CHEAP_EXTENSION_SQL}) AND branches > 0 AND {_LOW_FANOUT_SQL}"
    )
    return path_stats.withColumn(
        "pairs", F.expr("outsiders * (holders - outsiders / 2)")
    ).withColumn("crowded", should_extend)


def _join_path_stats(paths: DataFrame, path_stats: DataFrame) -> DataFrame:
    paths, path_stats = (
        df.drop("parent", "parent_pairs") for df in (paths, path_stats)
    )
    return materialize(salted_join(paths, path_stats, ["token"]), "paths")

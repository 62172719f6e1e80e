"""Measure the data leakage caused by randomly splitting per-trade training rows instead of whole buckets.

Rows within a bucket are identical, so only the number sampled from each bucket matters. These counts follow a
multivariate hypergeometric distribution and are sampled directly: first across hash groups of buckets, then
within each group. A bucket with billions of rows costs no more than any other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.operators.slicing import MAX_SLICES
from tickvol.operators.splits import DEFAULT_SEED, ceil_fraction
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import register_pickle_by_value

# The group count depends only on the data, so the sample is reproducible on any cluster size.
_BUCKETS_PER_GROUP = 200_000
_MIN_GROUPS = 16


def row_holdout_leakage(
    bucket_sizes: DataFrame, test_share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out exactly ``test_share`` of all rows, rounded up, and count each bucket's train and test rows.

    ``bucket_sizes`` is a materialized table with ``n_rows`` per bucket. A bucket with rows in both sets is
    flagged as ``leaked``: a model would be tested on a duplicate of a training row.
    """
    n_groups = min(
        max(_MIN_GROUPS, math.ceil(bucket_sizes.count() / _BUCKETS_PER_GROUP)),
        MAX_SLICES,
    )
    group_no = F.pmod(F.xxhash64(*BUCKET), F.lit(n_groups))
    groups = bucket_sizes.select(*BUCKET, "n_rows", group_no.alias("group_no")).groupBy(
        "group_no"
    )
    group_sizes = np.zeros(n_groups, np.int64)
    for group_index, size in groups.agg(F.sum("n_rows")).collect():
        group_sizes[group_index] = size
    test_counts = sample_multivariate_hypergeometric(
        group_sizes,
        ceil_fraction(int(group_sizes.sum()), test_share),
        np.random.default_rng([seed, n_groups]),
    )

    def sample_group(key: tuple, buckets: pd.DataFrame) -> pd.DataFrame:
        buckets = buckets.drop(columns="group_no").sort_values(BUCKET)
        rng = np.random.default_rng([seed, key[0]])
        return buckets.assign(
            n_test=sample_multivariate_hypergeometric(
                buckets["n_rows"].to_numpy(), test_counts[key[0]], rng
            )
        )

    register_pickle_by_value(__name__)
    sampled = groups.applyInPandas(
        sample_group, "stock_id bigint, time_id bigint, n_rows bigint, n_test bigint"
    )
    split_counts = sampled.selectExpr(
        *BUCKET, "n_rows", "n_rows - n_test AS n_train", "n_test"
    )
    return split_counts.withColumn("leaked", F.expr("n_train > 0 AND n_test > 0"))


def sample_multivariate_hypergeometric(
    sizes: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_samples`` items without replacement and return the count drawn from each category.

    Each round runs a Bernoulli trial with the same probability on every candidate. If the successes fit in
    the remaining sample, all are selected; otherwise they become the only candidates. All items are treated
    symmetrically, so every subset is equally likely.
    """
    selected, candidates = np.zeros_like(sizes), sizes
    while n_remaining := n_samples - selected.sum():
        successes = rng.binomial(candidates, n_remaining / candidates.sum())
        if successes.sum() <= n_remaining:
            selected = selected + successes
            candidates = candidates - successes
        else:
            candidates = successes
    return selected

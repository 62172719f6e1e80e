"""Represent multiple train/test splits of one table as two bitmask columns.

The table is stored once regardless of the number of splits. A split may exclude rows from both sets, as in a window
with a gap. A *splitter* is any function that maps a materialized table to its ``Splits``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_MASK, TEST_MASK = "train_mask", "test_mask"
MAX_SPLITS = 63


@dataclass(frozen=True)
class Splits:
    """Split membership: bit s of ``TRAIN_MASK`` or ``TEST_MASK`` marks a row as a train or test row of split s."""

    rows: DataFrame
    n_splits: int

    @classmethod
    def where(
        cls, df: DataFrame, predicate_pairs: Sequence[tuple[Column, Column]]
    ) -> Splits:
        """Create one split per (train, test) predicate pair. Null is treated as false."""
        if not 0 < len(predicate_pairs) <= MAX_SPLITS:
            raise ValueError(
                f"there must be between 1 and {MAX_SPLITS} splits, got {len(predicate_pairs)}"
            )

        def build_mask(predicates: Iterable[Column]) -> Column:
            bits = (
                F.when(predicate, 1 << split_no).otherwise(0)
                for split_no, predicate in enumerate(predicates)
            )
            return functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).cast(
                "bigint"
            )

        return cls(
            df.withColumns(
                dict(
                    zip((TRAIN_MASK, TEST_MASK), map(build_mask, zip(*predicate_pairs)))
                )
            ),
            len(predicate_pairs),
        )

    @classmethod
    def holdout(cls, df: DataFrame, *test_predicates: Column) -> Splits:
        """Create one split per predicate, testing on rows where it is true and training where it is false."""
        return cls.where(df, [(~predicate, predicate) for predicate in test_predicates])

    @classmethod
    def of_folds(cls, df: DataFrame, n_folds: int) -> Splits:
        """Create cross-validation splits: split k tests on rows whose ``fold`` is k and trains on the other folds."""
        return cls.holdout(df, *(F.col("fold") == fold for fold in range(n_folds)))

    def members(self) -> DataFrame:
        """Return the rows that belong to at least one split."""
        return self.rows.where(f"({TRAIN_MASK} | {TEST_MASK}) != 0")

    def by_side(self) -> DataFrame:
        """Explode to one row per train or test set membership, adding ``split_no`` and ``is_test``."""
        exploded = self.rows.withColumn(
            "_side", F.expr(f"explode(sequence(0, {2 * self.n_splits - 1}))")
        )
        labelled = exploded.withColumns(
            {"split_no": F.expr("int(_side div 2)"), "is_test": F.expr("_side % 2 = 1")}
        )
        is_member = f"getbit(if(is_test, {TEST_MASK}, {TRAIN_MASK}), split_no) = 1"
        return labelled.where(is_member).drop("_side", TRAIN_MASK, TEST_MASK)

    def has_empty_side(self) -> bool:
        combined_masks = self.rows.agg(
            F.bit_or(TRAIN_MASK), F.bit_or(TEST_MASK)
        ).first()
        return any(mask != (1 << self.n_splits) - 1 for mask in combined_masks)

    def testing_on_training(self, split_nos: Iterable[int]) -> Splits:
        """Return a copy in which the given splits also include their training rows in the test set."""
        selected_mask = sum(1 << split_no for split_no in split_nos)
        return replace(
            self,
            rows=self.rows.withColumn(
                TEST_MASK, F.expr(f"{TEST_MASK} | {TRAIN_MASK} & {selected_mask}L")
            ),
        )


Splitter = Callable[[DataFrame], Splits]

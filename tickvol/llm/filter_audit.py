"""Audit the overlap between a cleaning pipeline's filters: what each removes and costs in every possible order.

The texts are scanned once to produce one table of failing ids per filter. The rows that pass a set of filters do not
depend on their order, so a *prefix* is a set of filters, stored as a bitmask. A chain of left-anti joins with the id
tables gives the rows retained by each prefix, and a left-semi join finds those that the next filter removes.

All tables are partitioned by the unique row id, so there are no hot keys. Rows are exploded by prefix and counted
within a single stage, so the exploded rows are never shuffled. Everything runs as Spark SQL.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvol.functions.numeric import stable_sum
from tickvol.llm.tasks import sanitize_text, materialize
from tickvol.operators.skew import salted_join
from tickvol.operators.slicing import array_literal, task_count

# The report has one row per order and step, or 35,280 rows per part at this limit.
MAX_FILTERS = 7

_STEP_SCHEMA = "filter_order string, step int, filter string, prefix int, next int"

# DuckDB SQL equivalent of auditing ``basic_filters`` on ``documents`` and ``labels``. It brute-forces every order.
BASIC_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1), false) AS good,
           coalesce(doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1), false) AS toxic
    FROM documents
),
judged AS (
    SELECT part, good, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
),
orders AS (
    SELECT translate(range::VARCHAR, '12345', 'ABCDE') AS filter_order FROM range(12345, 54322)
    WHERE list_sort(string_split(range::VARCHAR, '')) = ['1', '2', '3', '4', '5']
),
played AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[:step - 1], '') != failed AS gone
    FROM judged, orders, (SELECT range::INT AS step FROM range(1, 6))
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT gone AND NOT fails) AS kept, count(*) FILTER (NOT gone AND fails) AS removed,
       count(*) FILTER (gone AND fails) AS redundant, count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
       count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM played GROUP BY part, filter_order, step, letter
"""


class DuplicateFilter(NamedTuple):
    """Rejects rows whose ``content`` has the same SHA-256 as a row with a smaller ``doc_id``."""

    content: Column


# A filter rejects a row by a predicate on its columns, as a duplicate, or because a table lists its ``doc_id``.
Filter = Column | DuplicateFilter | DataFrame


def basic_filters() -> dict[str, Filter]:
    """Return five common filters: too short, too repetitive, too much uppercase, markup symbols, exact duplicates."""
    text = sanitize_text("text")
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words, n_distinct = (
        F.size(array_col).cast("bigint")
        for array_col in (words, F.array_distinct(words))
    )
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
        > 3 * F.length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Filter],
    part: Column,
    losses: Mapping[str, DataFrame] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per document group (``part``), ``filter_order`` and 1-based ``step``, including zero counts.

    ``filter_order`` is the filter names joined by ``separator``, and ``filter`` is the one applied at this step. Row
    counts are per part: ``kept`` rows remain after the step, ``removed`` rows are dropped by it, ``redundant`` rows
    fail it but were dropped earlier, and ``unique_fails`` fail only this filter. Each entry in ``losses`` maps an
    output column to a table of ``doc_id``; the column counts the removed rows in that table. ``shapley`` sums the
    filter's removals over all orders; divide it by the number of orders to get the filter's Shapley value.

    Each filter is evaluated on the full input, independently of the others. A null predicate passes, and a null part
    becomes the empty string. Repeated rows are each counted and are not flagged as duplicates of one another. A row
    with a null id is never a duplicate and matches no id table. Id tables may contain repeated ids. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"between 1 and {MAX_FILTERS} filters can be audited in all orders, got {len(filters)}"
        )
    losses = losses or {}
    rows, failing_id_tables = _find_failing_ids(
        documents, list(filters.values()), part, list(losses.values())
    )
    n_tasks = task_count(documents.sparkSession, rows.count() * len(filters))

    def repartition_for_join(ids: DataFrame) -> DataFrame:
        return ids.repartition(n_tasks, "failing_id").hint("shuffle_hash")

    retained = rows.repartition(n_tasks, "id").withColumn("prefix", F.lit(0))
    for index, ids in enumerate(failing_id_tables):
        exploded = retained.withColumn(
            "prefix", F.expr(f"explode(array(prefix, prefix | {1 << index}))")
        )
        retained = exploded.join(
            repartition_for_join(ids),
            F.expr("id = failing_id AND (prefix & bit) > 0"),
            "left_anti",
        )

    with_next = retained.withColumn(
        "next",
        F.explode(F.lit([1 << index for index in range(len(failing_id_tables))])),
    )
    failures = functools.reduce(DataFrame.union, failing_id_tables)
    fails_next = F.expr("id = failing_id AND (next & bit) > 0")
    removals = with_next.where("(prefix & next) = 0").join(
        repartition_for_join(failures), fails_next, "left_semi"
    )
    loss_aggs = (
        F.count_if(f"listed_{index}").alias(f"lost_{index}")
        for index in range(len(losses))
    )
    removed_counts = removals.groupBy("part", "prefix", "next").agg(
        F.count("*").alias("removed"), *loss_aggs
    )
    input_counts = retained.groupBy("part", "prefix").agg(
        F.count("*").alias("entering")
    )
    return _build_report(
        materialize(input_counts, "survivors"),
        materialize(removed_counts, "removals"),
        list(filters),
        list(losses),
        separator,
    )


def order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total ``cost`` of each ``filter_order`` across all parts, sorted by ascending cost and then name.

    Every order keeps the same documents, but a filter only incurs a cost for those that reach it. ``costs`` maps each
    filter to its cost per document, in any unit; a missing cost raises an error. An empty audit returns no rows.
    """
    cost_map = F.create_map(
        *(F.lit(entry) for name, cost in costs.items() for entry in (name, float(cost)))
    )
    missing_cost_error = F.raise_error(
        F.format_string("no cost is given for the filter %s", "filter")
    )
    step_cost = F.coalesce(cost_map[F.col("filter")], missing_cost_error) * (
        F.col("kept") + F.col("removed")
    )
    return (
        audit.groupBy("filter_order")
        .agg(stable_sum(step_cost).alias("cost"))
        .orderBy("cost", "filter_order")
    )


def _find_failing_ids(
    documents: DataFrame,
    filters: Sequence[Filter],
    part: Column,
    losses: Sequence[DataFrame],
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows with a unique ``id``, ``part`` and ``listed_<n>``, and a ``failing_id, bit`` table per filter."""
    filter_cols = [
        (
            F.sha2(rule.content.cast("string"), 256)
            if isinstance(rule, DuplicateFilter)
            else rule
        ).alias(f"evidence_{index}")
        for index, rule in enumerate(filters)
        if not isinstance(rule, DataFrame)
    ]
    part = F.coalesce(part.cast("string"), F.lit("")).alias("part")
    evaluated = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("id"), "doc_id", part, *filter_cols
        ),
        "judged",
    )

    def match_doc_ids(table: DataFrame) -> DataFrame:
        ids = evaluated.select("id", "doc_id").dropna()
        lookup_ids = table.select("doc_id").distinct()
        return salted_join(ids, lookup_ids, ["doc_id"], "left_semi")

    def build_failing_id_table(index: int, rule: Filter) -> DataFrame:
        if isinstance(rule, DataFrame):
            failed = match_doc_ids(rule)
        elif isinstance(rule, DuplicateFilter):
            failed = _find_duplicates(
                evaluated.select(
                    "id", "doc_id", F.col(f"evidence_{index}").alias("digest")
                ).dropna()
            )
        else:
            failed = evaluated.where(f"evidence_{index}")
        return materialize(
            failed.selectExpr("id AS failing_id"), "failing-ids"
        ).withColumn("bit", F.lit(1 << index))

    rows = evaluated.select("id", "part")
    for index, table in enumerate(losses):
        rows = rows.join(
            match_doc_ids(table).selectExpr("id", f"true AS listed_{index}"),
            "id",
            "left",
        )
    return materialize(rows, "audited-rows"), list(
        itertools.starmap(build_failing_id_table, enumerate(filters))
    )


def _find_duplicates(df: DataFrame) -> DataFrame:
    id_ranges = df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return salted_join(df, id_ranges.where("first < last"), ["digest"]).where(
        "doc_id > first"
    )


def _build_report(
    input_counts: DataFrame,
    removed_counts: DataFrame,
    names: Sequence[str],
    loss_names: Sequence[str],
    separator: str,
) -> DataFrame:
    """Expand the per-prefix counts into one row per part, filter order and step.

    A filter's maximum removal count, when it runs first, is its total number of failures. Its minimum, when it runs
    last, is its ``unique_fails``.
    """
    filter_bits = {name: 1 << index for index, name in enumerate(names)}
    step_type = StructType.fromDDL(_STEP_SCHEMA)
    steps = [
        (
            separator.join(order),
            position + 1,
            name,
            sum(map(filter_bits.get, order[:position])),
            filter_bits[name],
        )
        for order in itertools.permutations(names)
        for position, name in enumerate(order)
    ]
    step_counts = (
        input_counts.where("prefix = 0")
        .select(
            "part",
            F.inline(
                array_literal(
                    [dict(zip(step_type.names, step)) for step in steps], step_type
                )
            ),
        )
        .join(input_counts, ["part", "prefix"], "left")
        .join(removed_counts, ["part", "prefix", "next"], "left")
        .fillna(0)
    )
    filter_window = Window.partitionBy("part", "filter")
    return step_counts.select(
        "part",
        "filter_order",
        "step",
        F.expr("entering - removed AS kept"),
        "removed",
        (F.max("removed").over(filter_window) - F.col("removed")).alias("redundant"),
        F.min("removed").over(filter_window).alias("unique_fails"),
        *(F.col(f"lost_{index}").alias(name) for index, name in enumerate(loss_names)),
        F.sum("removed").over(filter_window).alias("shapley"),
        "filter",
    )

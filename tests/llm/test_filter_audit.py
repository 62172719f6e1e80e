import itertools
import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, measure_row_io
from tickvol.llm import queries
from tickvol.llm.filter_audit import (
    BASIC_AUDIT_SQL,
    DuplicateFilter,
    audit_filters,
    basic_filters,
    order_costs,
)
from tickvol.workspace import create_small_df


def ids(spark, values):
    return create_small_df(spark, [(value,) for value in values], "doc_id bigint")


def simulate_filter_orders(row_numbers, failures_by_filter, valuable_rows):
    """Compute the expected audit rows by applying every permutation of the filters to sets of row numbers."""
    rows = []
    for order in itertools.permutations(failures_by_filter):
        remaining = set(row_numbers)
        for step, name in enumerate(order, 1):
            failures = failures_by_filter[name] & row_numbers
            other_failures = [
                failures_by_filter[other] for other in order if other != name
            ]
            removed = remaining & failures
            remaining = remaining - failures
            counts = map(
                len,
                (
                    remaining,
                    removed,
                    failures - removed,
                    failures.difference(*other_failures),
                    removed & valuable_rows,
                ),
            )
            rows.append((" > ".join(order), step, *counts, name))
    shapley = sum((Counter({row[-1]: row[3]}) for row in rows), Counter())
    return [(*row, shapley[name], name) for *row, name in rows]


def test_audit_matches_set_based_reference_for_all_filter_types(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, "", "a", "bb", f"text {i}"]),
        )
        for i in range(300)
    ]
    blocked_ids = [*range(0, 200, 3), 3, None]
    valuable_ids = [*range(0, 200, 2), 2, None]
    filters = {
        "short": F.length("text") < 2,
        "blocked": ids(spark, blocked_ids),
        "copy": DuplicateFilter(F.col("text")),
    }
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["id", "prefix", "bit", "evidence_0"], F.lit(1))
    )
    audit = audit_filters(
        docs,
        filters,
        F.expr("doc_id div 100"),
        {"lost": ids(spark, valuable_ids)},
        separator=" > ",
    )

    def find_row_numbers(predicate):
        return {row_number for row_number, row in enumerate(rows) if predicate(*row)}

    non_null_rows = [row for row in rows if None not in row]
    failures_by_filter = {
        "short": find_row_numbers(lambda _, text: text is not None and len(text) < 2),
        "blocked": find_row_numbers(lambda doc_id, _: doc_id in blocked_ids[:-1]),
        "copy": find_row_numbers(
            lambda *row: row in non_null_rows
            and any(other[1] == row[1] and other < row for other in non_null_rows)
        ),
    }
    ids_by_group = {"": [None], "0": range(100), "1": range(100, 200)}
    expected = [
        (group, *row)
        for group, doc_ids in ids_by_group.items()
        for row in simulate_filter_orders(
            find_row_numbers(lambda i, _: i in doc_ids),
            failures_by_filter,
            find_row_numbers(lambda i, _: i in valuable_ids[:-1]),
        )
    ]
    assert_same_rows(audit, expected)


def test_filter_interactions_match_sql(spark, medium):
    assert_matches_sql(
        queries.filter_interactions(spark, medium), medium, BASIC_AUDIT_SQL
    )


def test_edge_case_rows_match_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
        generate_text(2, 199),
        generate_text(2, 200),
        "a b " * 100,
        "ABC" + "é" * 97,
        "ABC|" * 9,
    ]
    rows = [
        (i, text, ["en", None, "", "fr"][i % 4]) for i, text in enumerate(texts * 2)
    ]
    rows += [rows[13], (None, texts[13], "de"), (13, "same id", "de")]
    labels = [
        (13, 1, 1),
        (13, 1, 0),
        (None, 1, 1),
        (30, 1, None),
        (3, None, 1),
        (999, 1, 1),
    ]
    tables = {
        "documents": create_small_df(
            spark, rows, "doc_id bigint, text string, lang string"
        ),
        "labels": create_small_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).drop("part").toPandas().to_parquet(
            tmp_path / f"{name}.parquet"
        )
    assert_matches_sql(
        queries.filter_interactions(spark, str(tmp_path)),
        str(tmp_path),
        BASIC_AUDIT_SQL,
    )


def test_prefixes_are_not_shuffled_even_with_many_duplicates(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text"
    )
    filters = {
        **{name: F.col("doc_id") == ord(name) for name in "ABCD"},
        "E": DuplicateFilter(F.col("text")),
    }
    audit_rows = []
    row_io = measure_row_io(
        spark,
        lambda: audit_rows.extend(audit_filters(docs, filters, F.lit("all")).collect()),
    )
    assert {row.kept for row in audit_rows if row.step == 5} == {
        30_000 - 9_999 - 3
    } and row_io.shuffled < 8 * 30_000


def test_order_costs_account_for_filter_overlap(spark):
    # Ranked by removals per unit cost alone, B would be second, but A already removes every row that B would.
    divisors = {"A": 2, "B": 4, "C": 5}
    costs = {"A": 1, "B": 1.5, "C": 2}
    filters = {
        name: F.col("doc_id") % divisor == 0 for name, divisor in divisors.items()
    }
    audit = audit_filters(ids(spark, range(100)), filters, F.expr("doc_id % 3"))

    def compute_cost(order, doc_id):
        n_passed = len(
            list(itertools.takewhile(lambda name: doc_id % divisors[name], order))
        )
        return sum(map(costs.get, order[: n_passed + 1]))

    totals = [
        (sum(compute_cost(order, i) for i in range(100)), "".join(order))
        for order in itertools.permutations(costs)
    ]
    ranked = [
        (row.cost, row.filter_order) for row in order_costs(audit, costs).collect()
    ]
    assert ranked == sorted(totals) and ranked[0] == (260, "ACB")
    assert order_costs(audit.limit(0), costs).collect() == []
    with pytest.raises(
        SparkRuntimeException, match="no cost is given for the filter C"
    ):
        order_costs(audit, {"A": 1, "B": 1}).collect()


def test_handles_empty_input_and_rejects_too_many_filters(spark):
    assert (
        audit_filters(documents(spark, []), basic_filters(), F.lit("all")).collect()
        == []
    )
    with pytest.raises(ValueError, match="filters"):
        audit_filters(
            documents(spark, []), dict.fromkeys("ABCDEFGH", F.lit(True)), F.lit("all")
        )

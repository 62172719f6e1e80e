import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, connect_duckdb
from tickvol.llm import queries
from tickvol.llm.difference_cover import COVER, MODULUS, ExtensionIndex
from tickvol.llm.periodic_runs import RUNS_SQL, RunRules, collapse_runs, find_runs


def reference_runs(words, rules):
    """Find periodic runs by brute force, checking every period at every word position."""
    min_periods = {}
    for period in range(len(words) // rules.min_repeats, 0, -1):
        start = 0
        for end in range(len(words) - period + 1):
            if end + period == len(words) or words[end] != words[end + period]:
                if end + period - start >= max(
                    rules.min_words, rules.min_repeats * period
                ):
                    min_periods[start, end + period - start] = period
                start = end + 1
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def reference_row(doc_id, text, rules=RunRules()):
    words = [word.decode() for word in (text or "").encode().split()]
    runs = reference_runs(words, rules)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        doc_id,
        len(words),
        runs,
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def nested_repeats(seed):
    """Generate text from a small vocabulary with nested and overlapping repeats."""
    rng, words = random.Random(seed), ["a"]
    while len(words) < 150:
        unit = words[-rng.randint(1, 40) :]
        words += (unit * 30)[: rng.randint(0, 4 * len(unit) + 20)] + rng.choices(
            "abc", k=rng.randint(0, 2)
        )
    return " ".join(words)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 256]), max_size=6), st.integers(1, 25)
        ),
        max_size=4,
    )
)
def test_longest_common_extensions_match_brute_force(repeats):
    symbols = [symbol for unit, count in repeats for symbol in unit * count] + [999]
    left, right = (
        indices[::7] for indices in np.nonzero(~np.eye(len(symbols), dtype=bool))
    )
    expected = [
        len(os.path.commonprefix([tuple(symbols[i:]), tuple(symbols[j:])]))
        for i, j in zip(left, right)
    ]
    assert ExtensionIndex(np.array(symbols)).extension(left, right).tolist() == expected


@pytest.mark.parametrize("rules", [RunRules(), RunRules(min_words=1, min_repeats=2)])
def test_runs_match_brute_force(spark, rules):
    fibonacci = ["a", "a b"]
    for _ in range(11):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    three_repeats = " ".join("abcdefghi" * 3)
    boundary_cases = [
        "x " * 23,
        "x " * 24,
        "x y\tz\n" * 8,
        three_repeats,
        three_repeats[:-1],
        "X x " * 12,
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_cases,
                fibonacci[-1],
                *map(nested_repeats, range(300)),
            ]
        ),
        (None, "y " * 30),
    ]
    rows += [rows[-1], (12, "x " * 12)]
    assert_same_rows(
        find_runs(documents(spark, rows), rules),
        [reference_row(*row, rules) for row in rows],
    )


def test_very_long_texts_and_periods(spark):
    passage = " ".join(f"w{i}" for i in range(150_000))
    rows = [
        (1, "la " * 500_000),
        (2, f"start {passage} {passage} {passage} w0 end"),
        (3, f"{passage} {passage}"),
    ]
    expected = [
        (1, [(0, 500_000, 1)], "la"),
        (2, [(1, 450_001, 150_000)], f"start {passage} end"),
        (3, [], rows[2][1]),
    ]
    assert_same_rows(find_runs(documents(spark, rows)).drop("n_words"), expected)


def test_collapse_runs_only_rewrites_texts_with_runs(spark):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 200)), (2, "so\n" + "ha ho " * 20 + "ha!"), (3, None)],
    )
    assert_same_rows(
        collapse_runs(docs_df),
        documents(spark, [(1, generate_text(1, 200)), (2, "so ha ho ha!"), (3, None)]),
    )
    assert find_runs(documents(spark, [])).collect() == []


def test_keep_layout_preserves_whitespace_around_collapsed_runs(spark):
    rng = random.Random(1)
    separators = [" ", "\n", "\t ", "\r\n\n  "]
    spaced_texts = (
        re.sub(" |^|$", lambda _: rng.choice(separators), nested_repeats(seed))
        for seed in range(40)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(text.replace("b", "é\xa0") for text in spaced_texts),
        *["é " * 30 + "é"] * 2,
        "la\n" * 3000,
    ]

    def reference_collapse(text):
        runs = reference_runs(text.encode().split(), RunRules())
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        return "".join(token for pos, token in enumerate(tokens) if pos not in dropped)

    collapsed_df = collapse_runs(documents(spark, enumerate(texts)), keep_layout=True)
    assert_same_rows(
        collapsed_df,
        documents(
            spark, enumerate(text and reference_collapse(text) for text in texts)
        ),
    )
    assert (
        reference_collapse("Title\n\n" + "ha " * 30 + "\n\n  End")
        == "Title\n\nha \n\n  End"
    )


def test_report_selects_first_run_with_most_repeats(spark):
    rows = [(1, "a b c " * 9 + "x y " * 25 + "z " * 25), (2, None)]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            1,
            3,
            27,
            50,
            2,
            25_000,
            digest("0,27,3\n27,50,2\n77,25,1\n"),
            digest("a b c x y z"),
        ),
        (2, 0, None, None, None, None, digest(""), digest("")),
    ]
    assert_same_rows(queries.periodicity_report(documents(spark, rows)), expected)


def test_find_runs_matches_reference_sql_without_shuffle(spark, small):
    actual = find_runs(queries.read(spark, small, "documents"))
    rows = connect_duckdb(small).sql(RUNS_SQL).fetchall()
    expected = [
        (*row[:2], [tuple(run.values()) for run in row[2]], row[3]) for row in rows
    ]
    assert_same_rows(actual, expected)
    assert (
        "Exchange" not in actual._jdf.queryExecution().executedPlan().toString()
        and any(row[2] for row in expected)
    )

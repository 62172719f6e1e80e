import re
from collections import Counter

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows
from tickvol.llm import queries
from tickvol.llm.quality import BASE_COUNTS_SQL, assess_quality, drop_low_quality

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = {
        n: [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for n in (2, 3, 5, 10)
    }
    trigram_counts = Counter(ngrams[3])
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams[3])
            if trigram_counts[ngram] > 1
            for k in range(3)
        }
    )

    def count_duplicate_ngram_chars(n):
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams[n])))}
        positions = {
            i + k
            for i, ngram in enumerate(ngrams[n])
            if first_index[ngram] < i
            for k in range(n)
        }
        return sum(len(words[pos]) for pos in positions)

    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, failed, *map(count_duplicate_ngram_chars, ngrams)


def test_quality_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 250_000),
        "a b c a b c a b",
        "a b\nc a b\n\nc a b\n \n \nc a b\r\n",
        "x " * 99,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(2, 60)),
        (3, "one"),
        (40, "a b"),
        (41, "c a b c"),
    ]
    actual = assess_quality(documents(spark, rows)).select(
        *BASE_COLUMNS, *(f"dup_{n}gram_chars" for n in (2, 3, 5, 10))
    )
    assert_same_rows(actual, [reference_quality_metrics(*row) for row in rows])


def test_each_rule_rejects_violating_text(spark):
    line = generate_text(3, 40).replace("\n", " ")
    text_by_rule = {
        "": generate_text(4, 200),
        "min_words": generate_text(5, 49),
        "max_symbols": generate_text(6, 200).replace(" ", " | "),
        "max_dup_10gram_chars": f"{generate_text(7, 100)} {line} {generate_text(8, 50)} {line} {line}",
        "max_dup_line_chars": generate_text(9, 60) + f"\n{'w' * 400}" * 3,
    }
    docs_df = documents(spark, enumerate(text_by_rule.values()))
    for rule, row in zip(
        text_by_rule, assess_quality(docs_df).orderBy("doc_id").collect()
    ):
        assert rule in row.failed_rules.split(",") and row.kept == (not rule)
        assert row.base_failed == (rule == "min_words")
    assert_same_rows(drop_low_quality(docs_df), docs_df.where("doc_id = 0"))


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_quality_report_matches_reference_sql_and_labels(spark, medium):
    report_df = queries.quality_report(spark, medium)
    assert_matches_sql(report_df.select(*BASE_COLUMNS), medium, BASE_COUNTS_SQL)
    labelled_pdf = (
        report_df.where("NOT base_failed")
        .join(queries.read(spark, medium, "labels"), "doc_id")
        .toPandas()
    )
    assert (labelled_pdf["kept"] == labelled_pdf["quality"]).mean() > 0.98

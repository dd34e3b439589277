"""Tests for text quality counts against a brute-force reference, and for verdicts against held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, numbered, stored, words
from tickloom.llm import runs
from tickloom.llm.corpus import read_table
from tickloom.llm.text_quality import fit_log_ratios, score_quality


def reference_counts(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        tokens
    ) < 10 or 100 * num_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, small_dataset):
    verdicts = {
        row.doc_id: row for row in runs.quality_verdicts(spark, small_dataset).collect()
    }
    expected = {
        doc["doc_id"]: reference_counts(doc["text"])
        for doc in stored(small_dataset, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in verdicts.items()} == expected
    for label in stored(small_dataset, "labels"):
        row = verdicts[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_classifies_held_out_documents_accurately(spark, medium_dataset):
    docs_df = read_table(spark, medium_dataset, "documents")
    labelled_df = docs_df.join(read_table(spark, medium_dataset, "labels"), "doc_id")
    log_ratios = fit_log_ratios(
        docs_df, labelled_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    eval_df = score_quality(
        labelled_df.filter("doc_id % 2 = 1"), log_ratios, keep=["quality"]
    ).filter("NOT base_failed")
    keep_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.1


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "\n", "\r\n", "#", "é ", "\x00"], k=60))
        for _ in range(400)
    ]
    rows = numbered(
        [*EDGE_CASE_TEXTS, " ".join(words(150_000, 1) + words(9, 1)), *texts]
    )
    docs_df = documents(spark, rows)
    actual = score_quality(docs_df, fit_log_ratios(docs_df, docs_df.limit(0))).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert all(row.score == 0 and row.kept != row.base_failed for row in actual)


def test_score_is_independent_of_document_length_and_adjacent_rows(spark):
    text = " ".join(words(300, 2))
    docs_df = documents(
        spark, enumerate([text, " ".join([text] * 20), "other words", text])
    )
    log_ratios = fit_log_ratios(docs_df, docs_df.filter("doc_id = 2"))
    scores = dict(
        score_quality(docs_df.coalesce(1), log_ratios)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] == scores[3] == pytest.approx(scores[1], rel=0.01)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    log_ratios = fit_log_ratios(empty_df, empty_df)
    assert not np.any(log_ratios)
    assert score_quality(empty_df, log_ratios).isEmpty()

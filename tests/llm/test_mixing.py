"""Tests for source mixing: targets are checked against exact fractions, and positions against the schedules."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    get_query_plan,
    stored,
    with_conflicting_columns,
)
from tickloom.llm import runs
from tickloom.llm.corpus import word_count
from tickloom.llm.mixing import (
    plan_mix,
    build_linear_schedules,
    restore_positions,
    to_training_order,
)

DOCS = "doc_id long, source string, text string"
SCHEDULES = "source string, schedule array<double>"


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (3, 1, 2)[n % 3] for n, name in enumerate(sources)}, {}
    while True:
        rate = (Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name, weight in weights.items()
            if weight * rate > 2 * sizes[name]
        }
        if not capped:
            return targets | {name: weight * rate for name, weight in weights.items()}
        targets, weights = targets | capped, {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(mix_plan, docs):
    """Assert that ``mix_plan``, as (source, row) pairs, meets the targets for ``docs``, as (doc_id, source, text)."""
    assert Counter((row.doc_id, row.size) for _, row in mix_plan) == Counter(
        (n, count_words(text)) for n, _, text in docs
    )
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += count_words(text)
    for source, target in reference_targets(sizes).items():
        rows = [row for name, row in mix_plan if name == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in rows
        )
        assert max(len(row.positions) for row in rows) <= 2
        assert (
            abs(sum(row.size * len(row.positions) for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_run_meets_source_targets(spark, medium_dataset):
    docs = [
        (doc["doc_id"], doc["source"], doc["text"])
        for doc in stored(medium_dataset, "documents")
    ]
    source_by_id = {doc_id: source for doc_id, source, _ in docs}
    mixed = runs.source_mix(spark, medium_dataset)
    rows = mixed.collect()
    assert_meets_targets([(source_by_id[row.doc_id], row) for row in rows], docs)
    assert all(row.taken == row.size * len(row.positions) for row in rows)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mixed))


def test_edge_case_mix_does_not_depend_on_partitioning(spark):
    sources = [None, "", "Z", "a", "～", "\U0001f600"]
    docs = [(n, sources[n % 9 % 6], "w " * (n % 17)) for n in range(300)] + [
        (None, "a", "no id"),
        (5, "a", "x"),
    ] * 2
    docs += [(400 + n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [(500, "blank", ""), (501, "Z", "w " * 10**5)]
    results = []
    for num_partitions in (1, 5):
        df = with_conflicting_columns(make_df(spark, docs, DOCS, num_partitions))
        schedules = build_linear_schedules(df, (3, 1, 2))
        results.append(
            plan_mix(
                df, schedules, word_count("text"), budget=1.5, keep=["doc_id", "source"]
            ).collect()
        )
    assert_meets_targets([(row.source, row) for row in results[0]], docs)
    assert sorted(map(str, results[0])) == sorted(map(str, results[1]))


def test_training_order_follows_schedules(spark):
    schedules = [
        ("early", [4.0, 0.0, 0.0]),
        ("rising", [0.0, 2.0]),
        ("steady", [1.0, 1.0]),
    ]
    docs = make_df(
        spark,
        [
            (n, ("early", "rising", "steady", "unlisted")[n % 4], "w")
            for n in range(3200)
        ],
        DOCS,
    )
    mix_plan = plan_mix(
        docs,
        make_df(spark, schedules, SCHEDULES),
        F.lit(1),
        budget=0.75,
        keep=["source"],
    )
    ordered = to_training_order(mix_plan, ["source"]).collect()
    assert [row.position for row in ordered] == sorted(row.position for row in ordered)
    by_quarter = [
        Counter(row.source for row in ordered if int(4 * row.position) == quarter)
        for quarter in range(4)
    ]
    assert by_quarter == [
        {"early": 600, "rising": 50, "steady": 200},
        {"early": 200, "rising": 150, "steady": 200},
        {"rising": 250, "steady": 200},
        {"rising": 350, "steady": 200},
    ]


def test_plan_mix_shuffles_documents_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mix_plan = plan_mix(
        make_df(spark, [(1, "a", "w")], DOCS),
        make_df(spark, [("a", [1.0, 1.0])], SCHEDULES),
        F.lit(1),
    )
    doc_and_cell_exchanges = re.findall(
        r"Exchange hashpartitioning\((?:cast\()?_cell#\d+[, ]", get_query_plan(mix_plan)
    )
    assert len(doc_and_cell_exchanges) == 2


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="a schedule needs"):
        plan_mix(
            make_df(spark, [(1, "a", "w")], DOCS),
            make_df(spark, [("a", [1.0, -1.0])], SCHEDULES),
            F.lit(1),
        )


def test_empty_input(spark):
    docs = make_df(spark, [], DOCS)
    assert to_training_order(
        plan_mix(docs, build_linear_schedules(docs, [1]), word_count("text"))
    ).isEmpty()


def test_restores_row_order_regardless_of_file_sizes(spark, tmp_path):
    df = spark.range(0, 100, 1, 5).selectExpr(
        "id AS doc_id", "repeat(sha2(string(id), 512), int(id)) AS file"
    )
    df.write.parquet(str(tmp_path / "mix"))
    ordered = restore_positions(
        with_conflicting_columns(spark.read.parquet(str(tmp_path / "mix")))
    )
    assert sorted(ordered.collect()) == [(n, n / 100) for n in range(100)]
    assert sorted(restore_positions(df).collect()) == [(n, None) for n in range(100)]


def test_restores_row_order_when_file_numbers_exceed_zero_padding(spark, tmp_path):
    part_numbers = [
        (9, 0),
        (20_000, 999),
        (20_000, 1000),
        (99_999, 0),
        (100_000, 0),
        (1_000_000, 0),
    ]
    for index, (task_id, file_number) in enumerate(part_numbers):
        table = pa.table({"doc_id": [2 * index, 2 * index + 1]})
        pq.write_table(
            table, tmp_path / f"part-{task_id:05d}-job-c{file_number:03d}.parquet"
        )
    ordered = restore_positions(spark.read.parquet(str(tmp_path)))
    assert sorted(ordered.collect()) == [(doc_id, doc_id / 12) for doc_id in range(12)]

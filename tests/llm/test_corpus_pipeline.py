"""Tests for each pipeline stage, run on the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, make_df, stored, with_conflicting_columns
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_packing import check_contiguous_fills, reference_chunks
from tests.llm.test_secret_scan import reference_base_spans
from tickloom.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS, default_tokenizer
from tickloom.llm.packing import assemble_sequences
from tickloom.session import materialize


@pytest.fixture(scope="module")
def after(spark, small_dataset):
    """Return the output rows of each stage, keyed by stage name, along with the input rows."""
    rows = [tuple(doc.values()) for doc in stored(small_dataset, "documents")]
    en_words = " ".join(text for _, text, lang, *_ in rows if lang == "en").split()
    rows += [
        rows[3],
        (900, None, "en", "a", None),
        (901, "", "en", "a", 0),
        (902, "12 34", "en", "a", 5),
    ]
    rows += [
        (903, " ".join(en_words[::-1]), None, None, None),
        (904, " ".join(en_words[::50]), "en", None, None),
    ]
    # This credential is made up for the test.
    rows += [
        (905, " ".join([*en_words[::70], "password=Made-Up-9z", "end"]), "en", "a", 0)
    ]
    docs = make_df(spark, rows, SCHEMAS["documents"])
    results = {"input": rows}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, with_conflicting_columns(docs), small_dataset), name
        )
        assert name == "packing" or tuple(docs.columns) == DOCUMENT_COLUMNS
        results[name] = docs.collect()
    return results


def test_drops_only_documents_with_no_identified_language(after):
    assert {row[0] for row in after["input"]} - {
        row.doc_id for row in after["language_id"]
    } == {900, 901, 902}
    assert [row.lang for row in after["language_id"] if row.doc_id == 903] == ["en"]


def test_deduplication_keeps_one_document_per_component(after):
    components = brute_force_components(
        {row.doc_id: row.text for row in after["language_id"]}, 5, 80
    )
    assert sorted(row.doc_id for row in after["jaccard_join"]) == sorted(
        {min_id for _, _, min_id, _ in components}
    )
    assert set(after["jaccard_join"]) < set(after["language_id"])


def test_masks_secrets_and_leaves_other_documents_unchanged(after):
    clean = {row for row in after["jaccard_join"] if not reference_base_spans(row.text)}
    masked = set(after["secret_scan"]) - clean
    assert (
        0
        < len(masked)
        == len(after["jaccard_join"]) - len(clean)
        == len(after["secret_scan"]) - len(clean)
    )
    assert all(
        "[SECRET]" in row.text
        and not reference_base_spans(row.text)
        and row.n_chars == len(row.text)
        for row in masked
    )


def test_mixing_upsamples_whole_documents(after):
    input_size, mixed_size = (
        sum(len(row.text.split()) for row in after[name])
        for name in ("secret_scan", "source_mixing")
    )
    assert mixed_size == pytest.approx(1.5 * input_size, rel=0.2)
    assert set(after["source_mixing"]) <= set(after["secret_scan"])
    assert max(Counter(after["source_mixing"]).values()) == 2


def test_every_sample_is_packed(after):
    sample_counts = Counter(row.doc_id for row in after["source_mixing"])
    assert (
        Counter(row.doc_id for row in after["packing"] if row.piece == 0)
        == sample_counts
    )
    assert max(check_contiguous_fills(after["packing"])) == 1024


def test_full_length_chunks_preserve_mix_order(after):
    assert len({row.position for row in after["packing"]}) == len(
        after["source_mixing"]
    )
    training_order = sorted(after["packing"], key=lambda row: row.sequence_position)
    positions = [row.position for row in training_order if row.length == 1024]
    assert positions and positions == sorted(positions)


def test_sequences_contain_tokens_of_masked_texts(spark, after):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    samples = after["source_mixing"]
    packed = after["packing"]
    expected = [
        chunk
        for row in samples
        for chunk in reference_chunks(tokenizer, row.doc_id, row.text, 1024)
    ]
    assert any("[SECRET]" in row.text for row in samples)
    assert Counter(
        (row.doc_id, row.piece, row.start, row.length, row.ids) for row in packed
    ) == Counter(expected)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(spark.createDataFrame(packed)).collect()
    }
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(row.ids) for row in packed
    )
    for row in packed:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert sequences[row.sequence_id].sequence_position == row.sequence_position


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

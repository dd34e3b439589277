"""Tests for launching a predefined run by name from the command line."""

from __future__ import annotations

from tests.llm.corpora import stored
from tickloom.llm import __main__ as command_line


def test_run_writes_output_to_given_path(spark, small_dataset, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "archived_pages",
            "--corpus",
            small_dataset,
            "--save-to",
            f"{tmp_path}/records.parquet",
        ]
    )
    assert len(command_line.RUNS) == 10
    assert len(stored(str(tmp_path), "records")) == len(stored(small_dataset, "pages"))

"""The command line lists every batch job and rejects unknown ones."""

from __future__ import annotations

from keylog.__main__ import jobs, main


def test_lists_batch_jobs():
    names = set(jobs())
    assert {"word_count", "bank_balance", "favorite_color", "enrich_purchases_left", "run_bank_balance"} <= names
    assert not any(n.endswith("_df") for n in names)


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "in", "out"]) == 2

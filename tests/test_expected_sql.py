"""Each batch job equals its DuckDB expected-result statement over the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from keylog.plans import accounts, balances, buyers, colors, enrichment, profiles, search, topics, words
from keylog.plans.sql import expected_sql
from tests.oracle import diff

JOBS = {
    name: getattr(mod, name)
    for mod in (accounts, balances, buyers, colors, enrichment, profiles, search, topics, words)
    for name in expected_sql()
    if hasattr(mod, name) and callable(getattr(mod, name))
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_expected_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got, want, extra, missing = diff(JOBS[name](spark, data_dir), expected_sql()[name], data_dir)
    assert (extra[:5], missing[:5]) == ([], []) and got == want

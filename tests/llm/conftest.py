"""Fixtures that lower size thresholds so small corpora exercise the large-scale code paths."""

import pytest

from valuewatch.llm.common import components, firsts
from valuewatch.llm.dedup import exact, lsh_forest, repeats
from valuewatch.operators import joins


@pytest.fixture
def everything_is_large(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    monkeypatch.setattr(firsts, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(exact, "COMBINE_BYTES", 500)
    monkeypatch.setattr(exact, "SUBTREES", 2)
    monkeypatch.setattr(lsh_forest, "SLICE_ROWS", 16)
    monkeypatch.setattr(repeats, "SEGMENT_WINDOWS", 500)
    monkeypatch.setattr(repeats, "RUNS_PER_GROUP", 16)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    if request.param == "large":
        request.getfixturevalue("everything_is_large")

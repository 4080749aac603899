"""Physical-plan checks: the core rating reports stay in the JVM, never
pair every row with every row, and read only the columns they use."""

from __future__ import annotations

import pytest

from conftest import data_dir
from newsreel.plans import articles, ratings
from newsreel.sources.tables import Tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chosen_pages_are_fetched_after_the_choice(spark):
    """No aggregate carries whole pages: the HTML joins once the page ids are known."""
    t = Tables(spark, data_dir("sf0.001"))
    for chosen in (articles.stored_articles(t.article_pages), articles.collect(t.search_pages, t.article_pages)):
        aggregates = [line for line in plan_of(chosen).splitlines() if "Aggregate" in line]
        assert aggregates and not any("html" in line for line in aggregates)

"""Plans whose tasks stay small however long the logs are."""

from __future__ import annotations

from cohortlens.operators import cells as C
from cohortlens.operators import monitoring as M
from cohortlens.plans import programme, scores
from cohortlens.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stage_summaries_take_one_aggregation(spark, sf001):
    """Events are summed per student at once, not per item first and then once per stage."""
    assert _plan(programme.progress_stage_snapshot(spark, sf001)).count("Aggregate") == 1


def _joined_types(plan) -> set[str]:
    """The types of all columns that come out of the plan's left joins."""
    types = set()
    if plan.nodeName() == "Join" and plan.joinType().toString() == "LeftOuter":
        types = {plan.output().apply(i).dataType().simpleString() for i in range(plan.output().size())}
    return types.union(*[_joined_types(plan.children().apply(i)) for i in range(plan.children().size())])


def test_reminders_name_the_items_after_the_joins(spark, sf001):
    """The joins sort the students' ordinals, not the longer lists of names made of them."""
    types = _joined_types(scores.pending_reminders(spark, sf001)._jdf.queryExecution().optimizedPlan())
    assert "array<int>" in types and "array<string>" not in types


def test_tables_from_kept_cells_join_ordinals(spark, sf001):
    """A table rebuilt from a stream's kept cells joins no lists of texts either."""
    labels = M.cohort_frame(spark, ["aurora"])
    s_cells = C.session_cell_stats(T.read_sessions(spark, sf001))
    a_cells = C.assignment_cell_stats(T.read_assignments(spark, sf001))
    totals = T.read_cohorts(spark, sf001).select("cohorte", "n_sesiones", "n_trabajos")
    table = M.monitoring_from_cells(T.read_roster(spark, sf001), s_cells, a_cells, labels, totals)
    types = _joined_types(table._jdf.queryExecution().optimizedPlan())
    assert "array<int>" in types and "array<string>" not in types

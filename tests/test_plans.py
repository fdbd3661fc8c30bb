"""Plan checks: pruned scans, no Python on data-sized input, ordering within buckets."""

import re
from cohortlens.operators.ranks import BUCKET_BYTES_CONF
from cohortlens.plans import analyses


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_rollup_reads_only_needed_columns(spark, sf001):
    plan = _plan(analyses.customer_churn_rollup(spark, sf001))
    assert "fecha_carga" not in plan.split("ReadSchema")[1].split("\n")[0]


def _unbucketed_orderings(plan: str) -> list[str]:
    """Window lines that order by a value without splitting the values into buckets first."""
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert windows, "expected a window"
    by_value = [line for line in windows if re.search(r"(ingreso_estimado|value)#\d+L? ASC", line)]
    assert by_value, "expected an ordering by value"
    return [line for line in by_value if "__b#" not in line]


def test_rank_queries_order_within_buckets(spark, sf001):
    for fn in (analyses.income_average_rank, analyses.income_by_plan_kruskal, analyses.describe_numeric_customers):
        assert _unbucketed_orderings(_plan(fn(spark, sf001))), "small inputs need no buckets"
        spark.conf.set(BUCKET_BYTES_CONF, "1")
        try:
            assert not _unbucketed_orderings(_plan(fn(spark, sf001)))
        finally:
            spark.conf.unset(BUCKET_BYTES_CONF)


def test_no_python_evaluation_in_core_analyses(spark, sf001):
    for fn in (
        analyses.churn_rate_by_plan,
        analyses.churn_analytic_table,
        analyses.describe_numeric_customers,
        analyses.categorical_screening,
        analyses.income_density,
        analyses.income_by_plan_kruskal,
    ):
        plan = _plan(fn(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_flagship_filters_reach_the_scan(spark, sf001):
    plan = _plan(analyses.churn_rate_by_plan(spark, sf001))
    assert "PushedFilters: [IsNotNull(cliente_id)]" in plan


def test_whole_table_tests_attach_totals_without_cross_joins(spark, sf001):
    for fn in (
        analyses.discount_plan_association,
        analyses.sex_discount_association,
        analyses.income_by_plan_kruskal,
        analyses.income_box_stats,
    ):
        plan = _plan(fn(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _groups_only_after_dealing(plan: str, keys: str) -> bool:
    """Whether rows are dealt by ``keys`` to 200 tasks, with no grouping by many keys below that."""
    below = re.split(rf"Exchange hashpartitioning\({keys}, 200\), REPARTITION_BY_NUM", plan)
    return len(below) == 2 and "Aggregate" not in below[1].split("FileScan")[0]

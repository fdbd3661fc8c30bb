"""Reports carry the same numbers as the standalone analyses."""

import pytest

from cohortlens.plans import analyses, reports


def _section(rows, section):
    return {(r["item"], r["metric"]): (r["value"], r["text"]) for r in rows if r["section"] == section}


def test_churn_report_sections_match_analyses(spark, sf0001):
    rows = reports.churn_driver_report(spark, sf0001).collect()
    plan = _section(rows, "rate_by_plan")
    for r in analyses.churn_rate_by_plan(spark, sf0001).collect():
        assert plan[(r["tipo_plan"], "churn_rate")][0] == pytest.approx(r["churn_rate"], rel=1e-12)
        assert plan[(r["tipo_plan"], "n_customers")][0] == r["n_customers"]
    audit = _section(rows, "audit")
    for r in analyses.cross_table_quality_report(spark, sf0001).collect():
        assert audit[(r["check"], "n_cases")][0] == r["n_cases"]
    tests = _section(rows, "categorical_tests")
    for r in analyses.categorical_screening(spark, sf0001).collect():
        assert tests[(r["variable"], "chi2")][0] == pytest.approx(r["chi2"], rel=1e-9)


def test_profile_and_first_look_reports_cover_their_sections(spark, sf0001):
    profile_sections = {r["section"] for r in reports.customer_profile_report(spark, sf0001).select("section").distinct().collect()}
    assert {"audit", "describe", "income_by_plan_test", "discount_by_plan_test", "correlations"} <= profile_sections
    look = reports.first_look_report(spark, sf0001).collect()
    assert {"preview", "schema", "describe", "age_density", "income_histogram"} <= {r["section"] for r in look}
    assert len({r["item"] for r in look if r["section"] == "preview"}) == 5


def _assert_section(rows, section, expected, keys):
    found = _section(rows, section)
    assert expected and len(found) == len(expected) * (len(expected[0]) - len(keys))
    for r in expected:
        item = "|".join("NULL" if r[k] is None else str(r[k]) for k in keys)
        for metric in set(r.asDict()) - set(keys):
            value, text = found[(item, metric)]
            if isinstance(r[metric], (int, float)) and not isinstance(r[metric], bool):
                assert value == pytest.approx(r[metric], rel=1e-9)
            else:
                assert value is None and text == (None if r[metric] is None else str(r[metric]))


def test_profile_sections_equal_their_standalone_analyses(spark, sf0001):
    rows = reports.customer_profile_report(spark, sf0001).collect()
    for section, analysis, keys in (
        ("discount_by_plan_share", analyses.discount_by_plan_row_share, ["tipo_plan", "descuento_activo"]),
        ("lines_box_by_marital", analyses.lines_box_by_marital, ["estado_civil"]),
        ("income_box", analyses.income_box_stats, []),
        ("tenure_box", analyses.tenure_box_stats, []),
        ("age_density", analyses.age_density, ["point"]),
        ("income_density", analyses.income_density, ["point"]),
        ("describe_all", analyses.describe_all_customers, ["variable"]),
    ):
        _assert_section(rows, section, analysis(spark, sf0001).collect(), keys)


def test_churn_sections_equal_their_standalone_analyses(spark, sf0001):
    rows = reports.churn_driver_report(spark, sf0001).collect()
    _assert_section(rows, "missing_customers", analyses.missing_summary_clientes(spark, sf0001).collect(), ["column"])
    _assert_section(rows, "missing_panel", analyses.missing_summary_churn_target(spark, sf0001).collect(), ["column"])
    tests = _section(rows, "numeric_tests")
    for r in analyses.numeric_screening(spark, sf0001).collect():
        assert tests[(r["variable"], "median_churn_0")][0] == r["median_churn_0"]
        assert tests[(r["variable"], "median_churn_1")][0] == r["median_churn_1"]
    assert ("n_obs_target", "mean") in _section(rows, "describe")


def test_first_look_counts_regions_and_zone_types(spark, sf0001):
    counted = {r["item"].split("|")[0] for r in reports.first_look_report(spark, sf0001).collect() if r["section"] == "category_counts"}
    assert {"region", "tipo_zona"} <= counted

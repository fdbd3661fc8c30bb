"""Edge cases of cleaning, counting and testing on small made-up rows."""

from pyspark.sql import functions as F

from cohortlens.operators import association, cohort, distribution, profile, quality, ranks
from cohortlens.operators.cleaning import clean_customers

CUSTOMER_SCHEMA = (
    "cliente_id string, zona_id string, region string, tipo_zona string, poblacion_zona string, edad string, "
    "sexo string, estado_civil string, num_lineas string, tipo_plan string, tipo_dispositivo string, "
    "ingreso_estimado string, antiguedad_meses string, descuento_activo string"
)


def _customer(cid, **kw):
    base = dict(
        cliente_id=cid, zona_id="Z01", region="Sur", tipo_zona="rural", poblacion_zona="100", edad="40",
        sexo="M", estado_civil="Casado/a", num_lineas="1", tipo_plan="Prepago", tipo_dispositivo="Tablet",
        ingreso_estimado="1000.50", antiguedad_meses="10", descuento_activo="0",
    )
    base.update(kw)
    return tuple(base[k] for k in [c.split()[0] for c in CUSTOMER_SCHEMA.split(", ")])


def test_nan_and_null_are_both_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,), (3.0,)], "x double")
    summary = quality.missing_summary(df).collect()[0]
    assert summary["n_missing"] == 2
    d = profile.describe_numeric(df, ["x"]).collect()[0]
    assert d["count"] == 2 and d["mean"] == 2.0


def test_identical_rows_with_null_count_as_duplicates(spark):
    rows = [_customer("C1", edad=None)] * 3
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    report = {r["check"]: r["n_cases"] for r in quality.customer_quality_report(df).collect()}
    assert report["duplicados_fila_completa"] == 2
    assert clean_customers(df).count() == 1


def test_rows_that_become_identical_by_cleaning_both_survive(spark):
    df = spark.createDataFrame([_customer("C1", sexo="X"), _customer("C1", sexo="?")], CUSTOMER_SCHEMA)
    cleaned = clean_customers(df).collect()
    assert len(cleaned) == 2 and all(r["sexo"] is None for r in cleaned)


def test_null_category_counts_as_catalog_violation_only(spark):
    df = spark.createDataFrame([_customer("C1", sexo=None, zona_id=None, antiguedad_meses=None)], CUSTOMER_SCHEMA)
    report = {r["check"]: r["n_cases"] for r in quality.customer_quality_report(df).collect()}
    assert report["sexo_fuera_catalogo"] == 1
    assert report["antiguedad_negativa"] == 0 and report["zona_id_Z99"] == 0


def test_cleaning_coerces_and_blanks(spark):
    df = spark.createDataFrame(
        [_customer("C1", edad="NA", ingreso_estimado="1234,56", antiguedad_meses="-3", descuento_activo="1.0", estado_civil="Viudo/a")],
        CUSTOMER_SCHEMA,
    )
    r = clean_customers(df).collect()[0]
    assert r["edad"] is None and r["ingreso_estimado"] is None and r["antiguedad_meses"] is None
    assert r["descuento_activo"] == 1.0 and r["estado_civil"] is None and r["poblacion_zona"] == 100.0


def test_rollup_with_all_null_labels_and_label_two(spark):
    panel = spark.createDataFrame(
        [("C1", "2024-01-01", None), ("C1", "2024-02-01", "si"), ("C2", "2024-01-01", "2"), ("C2", None, "0"), (None, "2024-01-01", "1")],
        "cliente_id string, fecha string, churn string",
    )
    rows = {r["cliente_id"]: r for r in cohort.rollup_panel(panel).collect()}
    assert set(rows) == {"C1", "C2"}
    assert rows["C1"]["ever_churn"] is None and rows["C1"]["n_obs_target"] == 2
    assert rows["C2"]["ever_churn"] == 2.0 and rows["C2"]["n_obs_target"] == 2
    assert rows["C2"]["first_target_month"].isoformat() == "2024-01-01"


def test_analytic_table_keeps_every_customer_row(spark):
    customers = spark.createDataFrame(
        [_customer("C1"), _customer("C1", num_lineas="2"), _customer("C3")], CUSTOMER_SCHEMA
    )
    panel = spark.createDataFrame(
        [("C1", "2024-01-01", "1"), ("C9", "2024-01-01", "0")], "cliente_id string, fecha string, churn string"
    )
    table = cohort.churn_analytic_table(customers, panel)
    assert table.count() == 3
    missing = cohort.missing_target_count(table).collect()[0]
    assert (missing["n_rows"], missing["n_missing_target"]) == (3, 1)
    dist = {r["ever_churn"]: r["n_customers"] for r in cohort.target_distribution(table).collect()}
    assert dist == {1.0: 2, None: 1}


def test_null_group_key_left_out_of_rates_kept_in_frequencies(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 0.0), ("a", 0.0)], "g string, ever_churn double")
    rates = cohort.rate_by_group(df, ["g"]).collect()
    assert [(r["g"], r["n_customers"], r["n_churn"]) for r in rates] == [("a", 2, 1.0)]
    freq = {r["value"]: r["n"] for r in profile.frequency_table(df, ["g"]).collect()}
    assert freq == {"a": 2, None: 1}


def test_constant_column_gives_null_statistics_without_raising(spark):
    df = spark.createDataFrame([(1.0, 5.0, "a"), (2.0, 5.0, "b"), (3.0, 5.0, "c")], "x double, c double, g string")
    corr = {(r["var_x"], r["var_y"]): r["r"] for r in association.correlation_matrix(df, ["x", "c"]).collect()}
    assert corr[("x", "c")] is None and corr[("c", "c")] is None and corr[("x", "x")] == 1.0
    assert distribution.kde_curve(df, "c").count() == 0
    kw = ranks.kruskal_wallis(df, "g", "c", ["a", "b", "c"]).collect()[0]
    assert kw["h"] is None and kw["pvalue"] is None


def test_empty_table_counts_zero_and_ratios_null(spark):
    df = spark.createDataFrame([], CUSTOMER_SCHEMA)
    assert quality.dedup_retention(df).collect()[0]["pct_kept"] is None
    assert all(r["n_missing"] == 0 and r["pct_missing"] is None for r in quality.missing_summary(df).collect())
    chi = association.chi_square_test(clean_customers(df), "tipo_plan", "descuento_activo").collect()[0]
    assert chi["n"] == 0 and chi["pvalue"] is None
    assert distribution.histogram(clean_customers(df), "edad", 5).count() == 0


def test_group_outside_list_is_summarised_but_not_tested(spark):
    rows = [("Prepago", float(i)) for i in range(5)] + [("Contrato", float(i + 3)) for i in range(5)] + [
        ("Premium", float(i + 6)) for i in range(5)
    ] + [("Empresa", 100.0)]
    df = spark.createDataFrame(rows, "tipo_plan string, ingreso_estimado double")
    summary = {r["tipo_plan"] for r in profile.group_summary(df, "tipo_plan", "ingreso_estimado").collect()}
    assert "Empresa" in summary
    kw = ranks.kruskal_wallis(df, "tipo_plan", "ingreso_estimado", ["Prepago", "Contrato", "Premium"]).collect()[0]
    assert kw["n"] == 15


def test_key_set_difference_treats_null_as_one_key(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "cliente_id string")
    right = spark.createDataFrame([("b",), ("c",), ("c",), (None,)], "cliente_id string")
    r = quality.key_set_difference(left, right).collect()[0]
    assert (r["only_in_panel"], r["only_in_clientes"]) == (1, 1)


def test_crosstab_fills_empty_cells_with_zero(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("b", 0.0)], "p string, d double")
    cells = {(r["p"], r["d"]): r["n"] for r in association.crosstab(df, "p", "d").collect()}
    assert cells == {("a", 0.0): 1, ("a", 1.0): 1, ("b", 0.0): 1, ("b", 1.0): 0}

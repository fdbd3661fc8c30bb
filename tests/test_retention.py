"""Customer master, survival, labels as known, signals, shifts and hazards on small rows made up for these tests."""

import datetime
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import change_points, hazard, signals
from cohortlens.plans import retention

CUSTOMER = (
    "cliente_id string, zona_id string, region string, tipo_zona string, poblacion_zona string, edad string, sexo string, estado_civil string, "
    "num_lineas string, tipo_plan string, tipo_dispositivo string, ingreso_estimado string, antiguedad_meses string, descuento_activo string"
)
PANEL = "cliente_id string, fecha string, churn string, fecha_carga timestamp"
BILLING = "cliente_id string, periodo string, total_amount double, data_mb double, any_unpaid boolean"
SUPPORT = "cliente_id string, month date, n_contacts bigint, n_unresolved bigint, n_cancel_intent bigint"
NETWORK = "zona_id string, mes string, latency double, outages bigint, coverage double, complaints bigint"


def loaded(month, day=5, hour=0):
    return datetime.datetime(*map(int, month.split("-")), day, hour, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([("Z01", "Sur", "rural", 900), ("Z02", "Norte", "urbana", 80)], "zona_id string, region string, tipo_zona string, poblacion_zona bigint")


@pytest.fixture(scope="module")
def customers(spark):
    row = lambda key, zone="Z01", age="30", lines="1", plan="Prepago", sex="M": (key, zone, "x", None, "1", age, sex, "Casado/a", lines, plan, "Tablet", "10.5", "3", "0")
    rows = [row("A"), row("A"), row("A", age="30.0"), row("A", age=None, sex="?")]  # all agree once cleaned
    rows += [row("B"), row("B", zone="z02", lines="2"), row("B", zone="Z99", lines="3")]
    rows += [row("C", zone="Z99", plan=None), row("D", zone=None, plan="Premium")]
    return spark.createDataFrame(rows, CUSTOMER)


def test_note_terms_in_any_script(spark):
    notes = [(1, "A", "Señal MALA, señal 5g"), (2, "A", "café 日本"), (3, "B", "señal\tbien"), (4, "B", ""), (5, "B", None), (6, "C", "señal"), (7, None, "señal")]
    rollup = spark.createDataFrame([("A", 1.0), ("B", 0.0), ("C", 2.0)], "cliente_id string, ever_churn double")
    found = signals.note_terms_by_churn(spark.createDataFrame(notes, "interaccion_id long, cliente_id string, nota string"), rollup).collect()
    assert {r.word: (r.n_churn, r.n_stay, r.pct_churn) for r in found} == {
        "señal": (1, 1, 50.0), "mala": (1, 0, 50.0), "g": (1, 0, 50.0), "café": (1, 0, 50.0), "日本": (1, 0, 50.0), "bien": (0, 1, 0.0),
    }


def test_shift_statistic_equals_all_pairs():
    rng = np.random.default_rng(1)
    for n in (2, 3, 10, 40):
        x = rng.integers(0, 6, n).astype(float)
        u = [abs(sum(np.sign(b - a) for a in x[:t] for b in x[t:])) for t in range(1, n)]
        p = min(1.0, 2 * math.exp(-6 * max(u) ** 2 / (n**3 + n**2)))
        assert change_points.pettitt(x) == (u.index(max(u)) + 1, pytest.approx(p))


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    months = [f"20{y:02d}-{m:02d}" for y in range(19, 25) for m in range(1, 13)]
    level = lambda i: 10 if i < 24 else 30 if i < 48 else 20
    rows = [("Z01", m, level(i) + i % 3 / 10, 1 + i % 2, 99.0, None) for i, m in enumerate(months) if i != 30]
    found = change_points.network_change_points(spark.createDataFrame(rows, NETWORK)).orderBy("change_month").collect()
    assert [(r.metric, r.change_month, r.median_before, r.median_after) for r in found] == [("latency", "2021-01", 10.1, 30.1), ("latency", "2023-01", 30.1, 20.1)]
    assert all(r.p_value < 0.05 for r in found)


def cox_gradient(x, duration, churned, beta):
    total = np.zeros(x.shape[1])
    for i in np.flatnonzero(churned):
        there = duration >= duration[i]
        weight = np.exp(x[there] @ beta)
        total += x[i] - weight @ x[there] / weight.sum()
    return total


def test_hazard_ratios_are_at_the_maximum(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(600):
        age, plan, flag = float(rng.integers(18, 80)), str(rng.choice(["a", "b", "c"], p=[0.5, 0.3, 0.2])), float(rng.integers(0, 2))
        leaves = rng.exponential(20 * math.exp(-(plan == "b") + 0.5 * flag))
        rows.append((int(min(leaves, 24)), bool(leaves < 24), age, plan, flag, plan))
    rows += [(5, False, 20.0, "idle", 0.0, "idle"), (5, True, None, "a", 0.0, "a")]  # nobody leaves from one level; one row lacks a value
    table = spark.createDataFrame(rows, "duration long, churned boolean, age double, plan string, flag double, twin string").repartition(5)
    found = {(r.variable, r.level): r for r in hazard.hazard_ratios(table, ["age"], ["plan", "flag"]).collect()}
    kept = rows[:600]
    base = {v: max(sorted({r[i] for r in kept}), key=lambda level: sum(r[i] == level for r in kept)) for v, i in (("plan", 3), ("flag", 4))}
    terms = [("age", "")] + [k for k in found if k[0] != "age" and str(base[k[0]]) != k[1]]
    ages = np.array([r[2] for r in kept])
    share = np.array([(sum(ages < a) + (sum(ages == a) + 1) / 2) / len(ages) for a in ages])
    x = np.array([share] + [[float(str(r[3] if v == "plan" else r[4]) == level) for r in kept] for v, level in terms[1:]]).T
    beta = np.array([math.log(found[t].hazard_ratio) for t in terms])
    assert len(found) == 6 and len(terms) == 4
    assert np.abs(cox_gradient(x, np.array([r[0] for r in kept]), np.array([r[1] for r in kept]), beta)).max() < 1e-5
    assert all(r.low < r.hazard_ratio < r.high for k, r in found.items() if k in terms)
    assert found["plan", "b"].hazard_ratio / found["plan", "a"].hazard_ratio > 1.5

    # With a copy of a column in the model its effect can't be told from the copy's.
    twice = {(r.variable, r.level): r.hazard_ratio for r in hazard.hazard_ratios(table, ["age"], ["plan", "flag", "twin"]).collect()}
    assert twice["plan", "b"] is None or twice["plan", "a"] is None
    assert twice["age", ""] == pytest.approx(found["age", ""].hazard_ratio, rel=1e-4)


def test_hazard_ratios_without_churn_or_customers(spark):
    table = spark.createDataFrame([(3, False, 1.0, "a")], "duration long, churned boolean, age double, plan string")
    for rows in (table, table.limit(0)):
        assert [tuple(r) for r in hazard.hazard_ratios(rows, ["age"], ["plan"]).collect()] == [("age", "", 0, 0, None, None, None)]


def test_revenue_adds_up_to_all_invoices(spark, sf0001):
    invoices = spark.read.parquet(f"{sf0001}/facturacion.parquet").where("cliente_id is not null").dropDuplicates()
    total = retention.monthly_arpu_by_plan(spark, sf0001).agg(F.sum("revenue")).first()[0]
    assert total == pytest.approx(invoices.agg(F.sum("importe")).first()[0])

"""One hot customer key holding a third of all rows: results stay whole and exact.

The inputs are made up for the test: a shared account key that appears on a
third of the customer rows and a third of the panel rows, beside ordinary
customers. Adaptive execution is set to treat any partition as skewed, so the
join and aggregate run through the split path and are compared with a plain
Python computation over the same rows.
"""

import contextlib
import datetime
from collections import defaultdict

from cohortlens.operators import cohort
from cohortlens.operators.ranks import BUCKET_BYTES_CONF, average_rank

CUSTOMER_SCHEMA = (
    "cliente_id string, zona_id string, region string, tipo_zona string, poblacion_zona string, edad string, "
    "sexo string, estado_civil string, num_lineas string, tipo_plan string, tipo_dispositivo string, "
    "ingreso_estimado string, antiguedad_meses string, descuento_activo string"
)
HOT = "C-SHARED"


@contextlib.contextmanager
def forced_skew_split(spark):
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _customers(n_plain=200):
    rows = []
    for i in range(n_plain):
        rows.append((f"C{i:04d}", "Z01", "Norte", "urbana", "1000", str(20 + i % 50), "M" if i % 2 else "F",
                     "Casado/a", str(1 + i % 3), "Prepago", "Android", str(1000 + i), str(i % 60), str(i % 2)))
    # The shared account: many distinct rows (different ages) plus exact repeats.
    for i in range(n_plain // 2):
        rows.append((HOT, "Z02", "Sur", "rural", "500", str(18 + i % 70), "F", "Soltero/a", "2", "Premium",
                     "iOS", "2500", "12", "1"))
    return rows


def _panel(n_plain=200, months=6):
    rows = []
    for i in range(n_plain):
        for m in range(1, months + 1):
            label = "1" if (i % 7 == 0 and m == months) else "0"
            rows.append((f"C{i:04d}", f"2024-0{m}-01", label, datetime.datetime(2024, m, 28)))
    for j in range(n_plain * months // 2):
        m = 1 + j % months
        rows.append((HOT, f"2024-0{m}-01", "1" if j == 3 else "0", datetime.datetime(2024, m, 28)))
    return rows


def test_hot_key_analytic_table_matches_plain_python(spark):
    customer_rows = _customers()
    panel_rows = _panel()
    customers = spark.createDataFrame(customer_rows, CUSTOMER_SCHEMA).repartition(8)
    panel = spark.createDataFrame(
        panel_rows, "cliente_id string, fecha string, churn string, fecha_carga timestamp"
    ).repartition(8)
    hot_share = sum(1 for r in panel_rows if r[0] == HOT) / len(panel_rows)
    assert hot_share >= 1 / 3

    with forced_skew_split(spark):
        table = cohort.churn_analytic_table(customers, panel)
        got = [(r["cliente_id"], r["edad"], r["ever_churn"], r["n_obs_target"]) for r in table.collect()]

    max_label, n_obs = defaultdict(float), defaultdict(int)
    for key, _, label, _ in panel_rows:
        max_label[key] = max(max_label[key], float(label))
        n_obs[key] += 1
    expected = [(r[0], float(r[5]), max_label[r[0]], n_obs[r[0]]) for r in set(customer_rows)]
    assert sorted(got) == sorted(expected)


def test_hot_value_average_rank_matches_plain_python(spark):
    # A third of the values are one repeated number; ranks must still be exact mean ranks.
    # One byte per rank bucket forces the bucketed ordering with its cut points.
    values = [float(v % 97) for v in range(600)] + [42.0] * 300
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(8)
    with forced_skew_split(spark):
        spark.conf.set(BUCKET_BYTES_CONF, "1")
        try:
            got = sorted((r["x"], r["rank"]) for r in average_rank(df, "x", []).collect())
        finally:
            spark.conf.unset(BUCKET_BYTES_CONF)
    ordered = sorted(values)
    first = {}
    for i, v in enumerate(ordered, start=1):
        first.setdefault(v, i)
    count = {v: ordered.count(v) for v in set(ordered)}
    expected = sorted((v, first[v] + (count[v] - 1) / 2) for v in values)
    assert got == expected

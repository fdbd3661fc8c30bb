"""Quality counts on small hand-built rows, made up for these tests; a missing value counts as outside its catalog."""

from datetime import datetime

from cohortlens.operators import enrichment

CUSTOMERS = [("C1",), ("C2",)]


def _counts(report):
    return {r["check"]: r["n_cases"] for r in report.collect()}


def test_support_quality_counts(spark):
    rows = [
        (1, "C1", "chat", "baja", "si", 60, "llama"),
        (1, "C9", "Telefono", "otros", "no", 0, " \t"),
        (2, None, None, "regalo", "quizas", None, None),
        (3, "C2", "app", "averia", None, 5, "ok"),
    ]
    support = spark.createDataFrame(rows, "interaccion_id long, cliente_id string, canal string, motivo string, resuelto string, duracion_seg long, nota string")
    assert _counts(enrichment.support_quality_report(support, spark.createDataFrame(CUSTOMERS, "cliente_id string"))) == {
        "duplicate_contact_id": 1,
        "null_customer": 1,
        "channel_outside_catalog": 2,
        "reason_outside_catalog": 1,
        "resolution_outside_catalog": 2,
        "missing_or_zero_duration": 2,
        "blank_note": 2,
        "orphan_customer": 1,
    }


def test_network_quality_counts(spark):
    rows = [
        ("Z1", "2024-01", 10.0, 90.0, 1),
        ("Z1", "2024-01", None, 101.0, None),
        ("Z1", "2024-03", 12.0, None, 2),
        ("Z9", "2024-02", 12.0, 100.0, 2),
    ]
    quality = spark.createDataFrame(rows, "zona_id string, mes string, latencia_ms double, cobertura_pct double, quejas long")
    zones = spark.createDataFrame([("Z1",), ("Z2",)], "zona_id string")
    # Z1 lacks February; Z2 lacks January to March.
    assert _counts(enrichment.network_quality_report(quality, zones)) == {
        "repeated_zone_month": 1,
        "null_latency": 1,
        "null_coverage": 1,
        "coverage_above_100": 1,
        "null_complaints": 1,
        "unknown_zone": 1,
        "missing_zone_months": 4,
    }


def test_billing_quality_counts(spark):
    at = datetime(2024, 2, 1)
    rows = [
        (1, "C1", at, 10.0, "pagado"),
        (1, "C1", at, 10.0, "pagado"),
        (2, "C9", at, -3.0, "PAGADO"),
        (3, None, at, None, None),
    ]
    billing = spark.createDataFrame(rows, "factura_id long, cliente_id string, fecha_emision timestamp, importe double, estado_pago string")
    assert _counts(enrichment.billing_quality_report(billing, spark.createDataFrame(CUSTOMERS, "cliente_id string"))) == {
        "duplicate_rows": 1,
        "duplicate_invoice_id": 1,
        "null_customer": 1,
        "null_amount": 1,
        "negative_amount": 1,
        "status_outside_catalog": 2,
        "orphan_customer": 1,
    }

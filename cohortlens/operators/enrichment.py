"""Customer-month context from billing, support and network quality.

Each source is reduced to its natural grain (customer-month or zone-month)
with grouped aggregates before any join, so joins happen between tables of
customer size, never between raw event tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import utc_month
from cohortlens.operators.partitions import spread
from cohortlens.operators.quality import catalog_violation, named_counts

# Payment states of an invoice, matched exactly in the quality report.
PAYMENT_STATUS_CATALOG = ("pagado", "pendiente", "impagado")
UNPAID_STATUS = "impagado"
# Support contact reason that signals intent to cancel.
CANCEL_REASON = "baja"
# Allowed values of the support table's channel, reason and resolution columns, matched exactly.
CHANNEL_CATALOG = ("telefono", "chat", "tienda", "app", "email")
REASON_CATALOG = ("facturacion", "averia", "portabilidad", "cobertura", "baja", "consulta_plan", "otros")
RESOLVED_CATALOG = ("si", "no")


def billing_customer_month(billing: DataFrame) -> DataFrame:
    """Invoices rolled up per (customer, billed month).

    Re-sent invoices repeat their row exactly, so the first level groups by
    invoice id within the customer-month and keeps one copy; the second level
    sums amounts, minutes and data and flags months with an unpaid invoice
    (status trimmed and lower-cased). Both levels share one shuffle by
    customer-month.
    """
    columns = ["cliente_id", "periodo", "factura_id", "importe", "minutos_voz", "datos_mb", "estado_pago"]
    invoices = (
        spread(billing.where(F.col("cliente_id").isNotNull()).select(columns), "cliente_id", "periodo")
        .groupBy("cliente_id", "periodo", "factura_id")
        .agg(
            F.first("importe").alias("importe"),
            F.first("minutos_voz").alias("minutos_voz"),
            F.first("datos_mb").alias("datos_mb"),
            F.max(F.lower(F.trim(F.col("estado_pago"))) == F.lit(UNPAID_STATUS)).alias("__unpaid"),
        )
    )
    return invoices.groupBy("cliente_id", "periodo").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("importe").alias("total_amount"),
        F.sum("minutos_voz").alias("minutes"),
        F.sum("datos_mb").alias("data_mb"),
        F.coalesce(F.max("__unpaid"), F.lit(False)).alias("any_unpaid"),
    )


def support_customer_month(support: DataFrame) -> DataFrame:
    """Support contacts per (customer, UTC calendar month of the contact)."""
    return (
        support.where(F.col("cliente_id").isNotNull())
        .withColumn("month", utc_month(F.col("fecha_hora")))
        .groupBy("cliente_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_contacts"),
            F.count_if(F.col("resuelto") == F.lit("no")).alias("n_unresolved"),
            F.count_if(F.col("motivo") == F.lit(CANCEL_REASON)).alias("n_cancel_intent"),
            F.coalesce(F.sum("duracion_seg"), F.lit(0)).cast("bigint").alias("total_seconds"),
        )
    )


def network_zone_month(quality: DataFrame, zones: DataFrame) -> DataFrame:
    """Network quality per (zone, month) with re-sent rows merged, plus the zone's region and type.

    Latency and coverage (capped at 100) are averaged over non-NULL values;
    outages and complaints take the largest report.
    """
    per_zone_month = quality.groupBy("zona_id", "mes").agg(
        F.avg("latencia_ms").alias("latency"),
        F.max("caidas").alias("outages"),
        F.avg(F.when(F.col("cobertura_pct") > 100, 100.0).otherwise(F.col("cobertura_pct"))).alias("coverage"),
        F.max("quejas").alias("complaints"),
    )
    return per_zone_month.join(zones.select("zona_id", "region", "tipo_zona"), "zona_id", "left").select(
        "zona_id", "mes", "region", "tipo_zona", "latency", "outages", "coverage", "complaints"
    )


def billing_quality_report(billing: DataFrame, customers: DataFrame) -> DataFrame:
    """Quality counts of the billing table, one named row each.

    Copies are first counted per distinct row, then per invoice, in one shuffle
    by invoice.
    """
    checks = {
        "null_customer": F.col("cliente_id").isNull(),
        "null_amount": F.col("importe").isNull(),
        "negative_amount": F.col("importe") < 0,
        "status_outside_catalog": catalog_violation(F.col("estado_pago"), PAYMENT_STATUS_CATALOG),
    }
    copies = spread(billing, "factura_id").groupBy(*billing.columns).agg(F.count(F.lit(1)).alias("__rows"))
    invoices = copies.groupBy("factura_id").agg(
        F.sum("__rows").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct"),
        *[F.sum(F.when(v, F.col("__rows")).otherwise(0)).alias(k) for k, v in checks.items()],
    )
    totals = invoices.agg(
        (F.sum("__rows") - F.sum("__distinct")).alias("duplicate_rows"),
        (F.sum("__rows") - F.count("factura_id")).alias("duplicate_invoice_id"),
        *[F.sum(k).alias(k) for k in checks],
    )
    names = ["duplicate_rows", "duplicate_invoice_id", *checks]
    per_table = named_counts(totals.fillna(0), names)
    orphans = (
        billing.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .join(customers.select("cliente_id"), "cliente_id", "left_anti")
        .agg(F.lit("orphan_customer").alias("check"), F.coalesce(F.sum("__rows"), F.lit(0)).alias("n_cases"))
    )
    return per_table.unionByName(orphans)


def enriched_analytic_table(
    analytic: DataFrame,
    billing_months: DataFrame,
    support_months: DataFrame,
    network_months: DataFrame,
) -> DataFrame:
    """Analytic rows widened with billing, support and zone-network history.

    Per customer: mean monthly billed amount, months with an unpaid invoice and
    support contacts (0 when none); per zone: mean monthly latency. Each side is
    aggregated to one row per key first, so every join is many-to-one and the
    analytic row count is preserved.
    """
    billing = billing_months.groupBy("cliente_id").agg(
        F.avg("total_amount").alias("avg_monthly_amount"),
        F.count_if(F.col("any_unpaid")).alias("unpaid_months"),
    )
    support = support_months.groupBy("cliente_id").agg(F.sum("n_contacts").alias("__contacts"))
    network = network_months.groupBy("zona_id").agg(F.avg("latency").alias("zone_avg_latency"))
    return (
        analytic.select("cliente_id", "zona_id", "ever_churn")
        .join(billing, "cliente_id", "left")
        .join(support, "cliente_id", "left")
        .join(network, "zona_id", "left")
        .select(
            "cliente_id",
            "ever_churn",
            "avg_monthly_amount",
            F.col("unpaid_months").cast("bigint").alias("unpaid_months"),
            F.coalesce(F.col("__contacts"), F.lit(0)).cast("bigint").alias("support_contacts"),
            "zone_avg_latency",
        )
    )


def support_quality_report(support: DataFrame, customers: DataFrame) -> DataFrame:
    """Quality counts of the support contacts, one named row each."""
    checks = {
        "duplicate_contact_id": F.count(F.lit(1)) - F.count_distinct(F.col("interaccion_id")),
        "null_customer": F.count_if(F.col("cliente_id").isNull()),
        "channel_outside_catalog": F.count_if(catalog_violation(F.col("canal"), CHANNEL_CATALOG)),
        "reason_outside_catalog": F.count_if(catalog_violation(F.col("motivo"), REASON_CATALOG)),
        "resolution_outside_catalog": F.count_if(catalog_violation(F.col("resuelto"), RESOLVED_CATALOG)),
        "missing_or_zero_duration": F.count_if(F.col("duracion_seg").isNull() | (F.col("duracion_seg") == 0)),
        "blank_note": F.count_if(F.col("nota").isNull() | F.col("nota").rlike(r"^\s*$")),
    }
    per_table = named_counts(support.agg(*[v.alias(k) for k, v in checks.items()]), list(checks))
    orphans = (
        support.where(F.col("cliente_id").isNotNull())
        .select("cliente_id")
        .join(customers.select("cliente_id"), "cliente_id", "left_anti")
        .agg(F.lit("orphan_customer").alias("check"), F.count(F.lit(1)).alias("n_cases"))
    )
    return per_table.unionByName(orphans)


def network_quality_report(quality: DataFrame, zones: DataFrame) -> DataFrame:
    """Quality counts of the zone-month network table, one named row each.

    ``missing_zone_months`` compares the catalogue's zones over every month
    between the first and last reported month with the pairs present.
    """
    month = F.to_date(F.concat(F.col("mes"), F.lit("-01")))
    checks = {
        "repeated_zone_month": F.count(F.lit(1)) - F.count_distinct(F.struct("zona_id", "mes")),
        "null_latency": F.count_if(F.col("latencia_ms").isNull()),
        "null_coverage": F.count_if(F.col("cobertura_pct").isNull()),
        "coverage_above_100": F.count_if(F.col("cobertura_pct") > 100),
        "null_complaints": F.count_if(F.col("quejas").isNull()),
    }
    per_table = named_counts(quality.agg(*[v.alias(k) for k, v in checks.items()]), list(checks))
    unknown = (
        quality.select("zona_id")
        .join(zones.select("zona_id"), "zona_id", "left_anti")
        .agg(F.lit("unknown_zone").alias("check"), F.count(F.lit(1)).alias("n_cases"))
    )
    span = quality.agg(F.struct(F.min(month).alias("lo"), F.max(month).alias("hi"))).scalar()
    calendar = zones.select(
        "zona_id",
        F.explode(F.sequence(span.getField("lo"), span.getField("hi"), F.expr("INTERVAL 1 MONTH"))).alias("__m"),
    ).where(span.getField("lo").isNotNull())
    present = quality.select("zona_id", month.alias("__m")).distinct()
    missing = calendar.join(present, ["zona_id", "__m"], "left_anti").agg(
        F.lit("missing_zone_months").alias("check"), F.count(F.lit(1)).alias("n_cases")
    )
    return per_table.unionByName(unknown).unionByName(missing)

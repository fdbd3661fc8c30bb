"""Who leaves, when and after what: the analyses that retention works with.

Every function takes (spark, data_dir), reads the tables it needs and returns a
DataFrame, like those in ``analyses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import change_points, enrichment, hazard, master, outcomes, signals
from cohortlens.plans.inputs import BILLING, NETWORK, SUPPORT, ZONES, panel_rollup, raw_customers, raw_panel
from cohortlens.sources.storage import scratch_path
from cohortlens.sources.tables import load_table

# Attributes weighed against each other in the hazard model.
HAZARD_NUMBERS = ("edad", "num_lineas", "ingreso_estimado", "poblacion_zona")
HAZARD_CATEGORIES = ("tipo_plan", "tipo_zona", "region", "tipo_dispositivo", "descuento_activo", "estado_civil", "sexo")


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    return master.customer_master(raw_customers(spark, data_dir), load_table(spark, data_dir, ZONES))


def _billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.billing_customer_month(load_table(spark, data_dir, BILLING))


def _support(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.support_customer_month(load_table(spark, data_dir, SUPPORT))


def _network(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.network_zone_month(load_table(spark, data_dir, NETWORK), load_table(spark, data_dir, ZONES))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The definitive customer table, one row per customer, stored with its conflicting source rows beside it."""
    folder = scratch_path(spark, "customer-master")
    return master.store_customer_master(raw_customers(spark, data_dir), load_table(spark, data_dir, ZONES), folder)


def early_warning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with their unpaid bills, support contacts, data use and zone outages of the latest three months."""
    return signals.early_warnings(
        _master(spark, data_dir), raw_panel(spark, data_dir), _billing(spark, data_dir), _support(spark, data_dir), _network(spark, data_dir)
    )


def zone_churn_vs_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn of each zone beside its network quality in the month before."""
    return signals.zone_churn_beside_network(_master(spark, data_dir), raw_panel(spark, data_dir), _network(spark, data_dir))


def customer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each plan's customers who are still there after each month."""
    plans = _master(spark, data_dir).where(F.col("tipo_plan").isNotNull()).select("cliente_id", "tipo_plan")
    return outcomes.survival_curve(outcomes.customer_durations(raw_panel(spark, data_dir)).join(plans, "cliente_id"), "tipo_plan")


def monthly_arpu_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and revenue per customer by month and plan, and the revenue that leavers take away."""
    return signals.revenue_by_plan(_master(spark, data_dir), raw_panel(spark, data_dir), _billing(spark, data_dir))


def support_note_terms_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in support notes by how strongly they set leavers apart from customers who stay."""
    return signals.note_terms_by_churn(load_table(spark, data_dir, SUPPORT), panel_rollup(spark, data_dir))


def churn_labels_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer-month's label beside what had been loaded about earlier months when it began."""
    return outcomes.labels_as_known(raw_panel(spark, data_dir))


def bill_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support contacts and churn in the month after a bill changed, by size of the change."""
    return signals.bill_change_response(raw_panel(spark, data_dir), _billing(spark, data_dir), _support(spark, data_dir))


def support_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer problems followed over repeated contacts, and whether the customer left with one open."""
    return signals.support_cases(load_table(spark, data_dir, SUPPORT), raw_panel(spark, data_dir))


def network_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from which a zone's network quality was lastingly better or worse."""
    return change_points.network_change_points(_network(spark, data_dir))


def churn_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes hasten or delay leaving when all are considered together."""
    customers = outcomes.customer_durations(raw_panel(spark, data_dir)).join(_master(spark, data_dir), "cliente_id")
    return hazard.hazard_ratios(customers, HAZARD_NUMBERS, HAZARD_CATEGORIES)

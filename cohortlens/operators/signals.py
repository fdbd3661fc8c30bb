"""What customers show before they leave: bills, support contacts and network quality.

Billing, support and network come in as the monthly tables of ``enrichment``,
the churn panel as the tables of ``outcomes``. Everything is reduced to one row
per customer, or per customer and month, before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import utc_month
from cohortlens.functions.numeric import coerce_numeric, parse_iso_date, percent
from cohortlens.operators.features import first_day, month_index
from cohortlens.operators.outcomes import exposed_months, first_churn_months
from cohortlens.operators.ranks import cumulative_counts
from cohortlens.operators.scalar import with_scalar_columns

KEY = "cliente_id"
# Months that count as recent, and as many before them to compare with.
RECENT_MONTHS = 3
# Groups that bill changes are split into, from the largest drop to the largest jump.
CHANGE_GROUPS = 10
SOLVED = "si"
# A word: letters of any script with their combining marks.
WORD = r"([\p{L}\p{M}]+)"


def month_of(period: Column | str) -> Column:
    """First day of a ``YYYY-MM`` month."""
    return F.to_date(F.concat(F.col(period) if isinstance(period, str) else period, F.lit("-01")))


def early_warnings(master: DataFrame, panel: DataFrame, billing_months: DataFrame, support_months: DataFrame, network_months: DataFrame) -> DataFrame:
    """Current customers with the signals of the three months up to the panel's latest.

    Current means no churn label so far, whether or not the panel knows the
    customer. Counts are 0 without rows; the data ratio compares mean monthly use
    with the three months before and is NULL where either is missing.
    """
    latest = panel.agg(month_index(F.max(parse_iso_date("fecha")))).scalar()
    age = lambda month: latest - month_index(month)
    recent = F.col("age") < RECENT_MONTHS
    within = lambda table, month, months: table.withColumn("age", age(month)).where(F.col("age").between(0, months - 1))
    billing = within(billing_months, month_of("periodo"), 2 * RECENT_MONTHS).groupBy(KEY).agg(
        F.count_if(recent & F.col("any_unpaid")).alias("unpaid_months"),
        F.try_divide(F.avg(F.when(recent, F.col("data_mb"))), F.avg(F.when(~recent, F.col("data_mb")))).alias("data_ratio"),
    )
    counts = ("n_contacts", "n_unresolved", "n_cancel_intent")
    support = within(support_months, F.col("month"), RECENT_MONTHS).groupBy(KEY).agg(*[F.sum(c).alias(c) for c in counts])
    network = within(network_months, month_of("mes"), RECENT_MONTHS).groupBy("zona_id").agg(F.sum("outages").alias("zone_outages"))
    left = panel.where(coerce_numeric("churn") == 1).select(KEY).distinct()
    current = master.select(KEY, "zona_id").join(left, KEY, "left_anti")
    joined = current.join(billing, KEY, "left").join(support, KEY, "left").join(network, "zona_id", "left")
    return joined.fillna(0, ["unpaid_months", *counts]).select(
        KEY, first_day(latest).alias("as_of_month"), "unpaid_months", *counts, "data_ratio", "zone_outages"
    )


def zone_churn_beside_network(master: DataFrame, panel: DataFrame, network_months: DataFrame) -> DataFrame:
    """Monthly churn per zone and the zone's network quality in the month before."""
    zones = master.where(F.col("zona_id").isNotNull()).select(KEY, "zona_id")
    churn = exposed_months(panel).join(zones, KEY).groupBy("zona_id", "month").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("churned").alias("n_churn")
    )
    quality = ("latency", "outages", "coverage", "complaints")
    before = network_months.select("zona_id", F.add_months(month_of("mes"), 1).alias("month"), *quality)
    return churn.withColumn("churn_rate", percent("n_churn", "n_customers")).join(before, ["zona_id", "month"], "left").select(
        "zona_id", "month", "n_customers", "n_churn", "churn_rate", *quality
    )


def revenue_by_plan(master: DataFrame, panel: DataFrame, billing_months: DataFrame) -> DataFrame:
    """Billed customers, revenue and revenue per customer by month and plan, and what leavers paid.

    Bills of customers without a known plan stay, under a NULL plan, so revenue
    adds up to all invoices that name a customer.
    """
    billed = billing_months.select(KEY, "periodo", F.coalesce("total_amount", F.lit(0.0)).alias("amount"))
    leaves = F.coalesce(F.col("first_churn") == month_of("periodo"), F.lit(False))
    joined = billed.join(master.select(KEY, "tipo_plan"), KEY, "left").join(first_churn_months(panel), KEY, "left")
    return (
        joined.groupBy("periodo", "tipo_plan")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("amount").alias("revenue"),
            F.count_if(leaves).alias("n_churn"),
            F.sum(F.when(leaves, F.col("amount")).otherwise(0.0)).alias("lost_revenue"),
        )
        .withColumn("arpu", F.col("revenue") / F.col("n_customers"))
        .select("periodo", "tipo_plan", "n_customers", "revenue", "arpu", "n_churn", "lost_revenue")
    )


def bill_change_response(panel: DataFrame, billing_months: DataFrame, support_months: DataFrame) -> DataFrame:
    """How often customers call or leave in the month after their bill changed, by size of the change.

    A bill counts if the month before was billed too and the customer could
    still leave in the month after. Bills are counted per distinct change first;
    ties share a group, so groups can differ in size.
    """
    history = Window.partitionBy(KEY).orderBy("mi")
    bills = (
        billing_months.where(F.col("total_amount") > 0)
        .select(KEY, "total_amount", month_index(month_of("periodo")).alias("mi"))
        .withColumns({"before": F.lag("total_amount").over(history), "before_mi": F.lag("mi").over(history)})
        .where(F.col("before_mi") == F.col("mi") - 1)
        .select(KEY, (F.col("mi") + 1).alias("mi"), F.round(F.col("total_amount") / F.col("before"), 6).alias("change"))
    )
    outcome = exposed_months(panel).select(KEY, month_index(F.col("month")).alias("mi"), "churned")
    contacts = support_months.select(KEY, month_index(F.col("month")).alias("mi"), F.lit(True).alias("contacted"))
    counted = bills.join(outcome, [KEY, "mi"]).join(contacts, [KEY, "mi"], "left").groupBy(F.lit("all").alias("every"), "change").agg(
        F.count(F.lit(1)).alias("bills"), F.count_if("contacted").alias("contacted"), F.count_if("churned").alias("churned")
    )
    ranked = cumulative_counts(counted, ["every"], "change", "bills")
    group = F.ceil(F.col("cum") * CHANGE_GROUPS / F.col("n"))
    return (
        ranked.groupBy(group.alias("change_group"))
        .agg(
            F.min("change").alias("lowest_change"),
            F.max("change").alias("highest_change"),
            F.sum("bills").alias("n_bills"),
            F.sum("contacted").alias("n_contacted"),
            F.sum("churned").alias("n_churn"),
        )
        .withColumns({"contact_rate": percent("n_contacted", "n_bills"), "churn_rate": percent("n_churn", "n_bills")})
        .orderBy("change_group")
    )


def support_cases(support: DataFrame, panel: DataFrame) -> DataFrame:
    """Contacts of a customer about one matter joined to cases that end when it is solved.

    A contact's case follows from the number of solved contacts before it.
    These are counted within each month and over earlier months, so even a
    shared account's contacts are never ordered in one piece.
    """
    about = [KEY, "motivo"]
    contacts = support.where(F.col(KEY).isNotNull()).select(
        *about, "interaccion_id", "fecha_hora", utc_month(F.col("fecha_hora")).alias("month"),
        F.coalesce(F.col("resuelto") == SOLVED, F.lit(False)).cast("int").alias("solved"),
    )
    in_month = Window.partitionBy(*about, "month").orderBy("fecha_hora", "interaccion_id").rowsBetween(Window.unboundedPreceding, -1)
    months_before = Window.partitionBy(*about).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = contacts.groupBy(*about, "month").agg(F.sum("solved").alias("solved_then")).select(
        *about, "month", F.coalesce(F.sum("solved_then").over(months_before), F.lit(0)).alias("earlier")
    )
    numbered = contacts.withColumn("case", F.coalesce(F.sum("solved").over(in_month), F.lit(0))).join(monthly, [*about, "month"])
    moment = F.struct("fecha_hora", "interaccion_id")
    cases = numbered.groupBy(*about, (F.col("case") + F.col("earlier")).alias("case")).agg(
        F.min(moment).alias("first"), F.max("fecha_hora").alias("last_contact_at"), F.count(F.lit(1)).alias("n_contacts"), (F.max("solved") == 1).alias("solved")
    )
    left_open = ~F.col("solved") & F.coalesce(F.col("first_churn") >= utc_month(F.col("last_contact_at")), F.lit(False))
    return cases.join(first_churn_months(panel), KEY, "left").select(
        F.col("first.interaccion_id").alias("case_id"), *about, F.col("first.fecha_hora").alias("opened_at"),
        "last_contact_at", "n_contacts", "solved", left_open.alias("left_open"),
    )


def note_terms_by_churn(support: DataFrame, rollup: DataFrame) -> DataFrame:
    """How many contacts of leavers and of others have each word in their note, and its chi-square.

    Words are counted once per note, in lower case, whatever the script. Ordered
    by how strongly a word goes with either class.
    """
    outcome = rollup.where(F.col("ever_churn").isin(0.0, 1.0)).select(KEY, (F.col("ever_churn") == 1).alias("left"))
    contacts = support.where(F.col("nota").isNotNull()).select(KEY, "nota").join(outcome, KEY)
    words = F.array_distinct(F.transform(F.regexp_extract_all("nota", F.lit(WORD)), F.lower))
    by_word = contacts.select("left", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("left").alias("n_churn"), F.count_if(~F.col("left")).alias("n_stay")
    )
    totals = contacts.agg(F.count_if("left").alias("left"), F.count_if(~F.col("left")).alias("stay"))
    with_word = (F.col("n_churn") + F.col("n_stay")).cast("double")
    n = (F.col("left") + F.col("stay")).cast("double")
    # All four cells of the table differ from what is expected by the same amount.
    gap = F.greatest(F.abs(F.col("n_churn") - with_word * F.col("left") / n) - 0.5, F.lit(0.0))
    margins = with_word * (n - with_word) * F.col("left") * F.col("stay")
    return (
        with_scalar_columns(by_word, totals)
        .select(
            "word", "n_churn", "n_stay", percent("n_churn", "left").alias("pct_churn"), percent("n_stay", "stay").alias("pct_stay"),
            F.coalesce(F.try_divide(gap * gap * n * n * n, margins), F.lit(0.0)).alias("chi2"),
        )
        .orderBy(F.desc("chi2"), "word")
    )

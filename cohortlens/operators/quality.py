"""Data-quality audit: missing values, duplicates, catalog and range checks, key agreement.

Each report computes all of a table's predicate checks in one aggregate pass.
Duplicate counts compare whole rows or keys as structs, so NULLs compare equal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortlens.functions.numeric import coerce_numeric, parse_iso_date, percent, round_half_even
from cohortlens.operators.cleaning import LABEL_CATALOG, MARITAL_CATALOG, PLAN_CATALOG, SEX_CATALOG, ZONE_SENTINEL


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_summary(df: DataFrame) -> DataFrame:
    """Per column: missing count, percentage of rows and Spark type; most missing first."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"__m{i}").alias("n_missing"),
                F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return (
        agg.select("__rows", F.inline(rows))
        .select(
            "column",
            F.col("n_missing").cast("bigint").alias("n_missing"),
            percent("n_missing", "__rows").alias("pct_missing"),
            "dtype",
        )
        .orderBy(F.desc("n_missing"), "column")
    )


def schema_info(df: DataFrame) -> DataFrame:
    """Position, name, non-NULL count and Spark type of each column, in stored order."""
    agg = df.agg(*[F.count(F.col(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("bigint").alias("position"),
                F.lit(c).alias("column"),
                F.col(f"__n{i}").cast("bigint").alias("non_null"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
            )
            for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))
        ]
    )
    return agg.select(F.inline(rows)).orderBy("position")


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Rows and columns of one table."""
    return df.agg(
        F.lit(name).alias("table"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
    )


def distinct_rows(columns: Sequence[str]) -> Column:
    """Distinct count of whole rows over ``columns``; NULLs compare equal."""
    return F.count_distinct(F.struct(*[F.col(c) for c in columns]))


def surplus_rows(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Rows minus distinct rows over ``columns`` (all by default): three copies count 2."""
    return F.count(F.lit(1)) - distinct_rows(list(columns or df.columns))


def catalog_violation(column: Column, allowed: Sequence) -> Column:
    """True when the value is NULL or outside ``allowed`` (exact match)."""
    return column.isNull() | ~column.isin(list(allowed))


def named_counts(agg_row: DataFrame, names: Sequence[str]) -> DataFrame:
    """One-row aggregate with columns ``names`` to (check, n_cases) rows, in that order."""
    return agg_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n_cases"))
                    for n in names
                ]
            )
        )
    )


def customer_quality_report(raw: DataFrame) -> DataFrame:
    """Eight counts on the raw customer extract, one named row each."""
    checks = {
        "duplicados_fila_completa": surplus_rows(raw),
        "cliente_id_duplicado": F.count(F.lit(1)) - F.count_distinct(F.struct("cliente_id")),
        "sexo_fuera_catalogo": F.count_if(catalog_violation(F.col("sexo"), SEX_CATALOG)),
        "estado_civil_fuera_catalogo": F.count_if(catalog_violation(F.col("estado_civil"), MARITAL_CATALOG)),
        "antiguedad_negativa": F.count_if(coerce_numeric("antiguedad_meses") < 0),
        "edad_faltante": F.count_if(F.col("edad").isNull()),
        "ingreso_faltante": F.count_if(F.col("ingreso_estimado").isNull()),
        "zona_id_Z99": F.count_if(F.col("zona_id") == F.lit(ZONE_SENTINEL)),
    }
    return named_counts(raw.agg(*[v.alias(k) for k, v in checks.items()]), list(checks))


def cross_table_quality_report(raw_customers: DataFrame, raw_panel: DataFrame) -> DataFrame:
    """Eight counts across the customer extract and the label panel, one named row each."""
    customer_checks = {
        "clientes_duplicados_exactos": surplus_rows(raw_customers),
        "cliente_id_duplicado": F.count(F.lit(1)) - F.count_distinct(F.struct("cliente_id")),
        "sexo_fuera_catalogo": F.count_if(catalog_violation(F.col("sexo"), SEX_CATALOG)),
        "estado_civil_fuera_catalogo": F.count_if(catalog_violation(F.col("estado_civil"), MARITAL_CATALOG)),
        "antiguedad_negativa": F.count_if(coerce_numeric("antiguedad_meses") < 0),
        "zona_id_Z99": F.count_if(F.col("zona_id") == F.lit(ZONE_SENTINEL)),
    }
    panel_checks = {
        "churn_target_duplicado_cliente_fecha": surplus_rows(raw_panel, ["cliente_id", "fecha"]),
        "churn_fuera_catalogo": F.count_if(catalog_violation(coerce_numeric("churn"), LABEL_CATALOG)),
    }
    c = named_counts(raw_customers.agg(*[v.alias(k) for k, v in customer_checks.items()]), list(customer_checks))
    p = named_counts(raw_panel.agg(*[v.alias(k) for k, v in panel_checks.items()]), list(panel_checks))
    return c.unionByName(p)


def catalog_violation_counts(raw_customers: DataFrame, raw_panel: DataFrame) -> DataFrame:
    """Rows and catalog violations for the categorical customer columns and the panel label."""
    customer_catalogs: Mapping[str, Sequence] = {
        "sexo": SEX_CATALOG,
        "estado_civil": MARITAL_CATALOG,
        "tipo_plan": PLAN_CATALOG,
    }
    c = raw_customers.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(catalog_violation(F.col(k), v)).alias(k) for k, v in customer_catalogs.items()],
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("variable"), F.col("__rows").alias("n_rows"), F.col(k).alias("n_violations"))
                    for k in customer_catalogs
                ]
            )
        )
    )
    p = raw_panel.agg(
        F.lit("churn").alias("variable"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(catalog_violation(coerce_numeric("churn"), LABEL_CATALOG)).alias("n_violations"),
    )
    return c.unionByName(p).select(
        "variable", F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_violations").cast("bigint").alias("n_violations")
    )


def dedup_retention(raw: DataFrame, digits: int = 2) -> DataFrame:
    """Rows before and after removing exact duplicate rows, and the percentage kept."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows_before"), distinct_rows(raw.columns).alias("rows_after")
    ).select(
        "rows_before",
        F.col("rows_after").cast("bigint").alias("rows_after"),
        round_half_even(percent("rows_after", "rows_before"), digits).alias("pct_kept"),
    )


def key_cardinality(tables: Mapping[str, DataFrame], key: str = "cliente_id", approx_rsd: float | None = None) -> DataFrame:
    """Rows and distinct non-NULL keys per table (approximate distinct count when ``approx_rsd`` is set)."""
    parts = []
    for name, df in tables.items():
        distinct = (
            F.count_distinct(F.col(key)) if approx_rsd is None else F.approx_count_distinct(key, approx_rsd)
        )
        parts.append(
            df.agg(
                F.lit(name).alias("tabla"),
                F.count(F.lit(1)).alias("filas"),
                distinct.cast("bigint").alias("clientes_unicos"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_horizon(panel: DataFrame, column: str = "fecha") -> DataFrame:
    """Distinct non-NULL months and the first and last one, on parsed ISO dates."""
    d = parse_iso_date(column)
    return panel.agg(
        F.count_distinct(d).alias("n_months"), F.min(d).alias("first_month"), F.max(d).alias("last_month")
    )


def key_set_difference(left: DataFrame, right: DataFrame, key: str = "cliente_id") -> DataFrame:
    """Distinct keys only in ``right`` (``only_in_panel``) and only in ``left`` (``only_in_clientes``).

    Both key sets are tagged and grouped once by key; a NULL key is one value
    on each side. The grouping has a map-side partial step, so a key repeated
    across a large share of rows is reduced before the shuffle.
    """
    tagged = left.select(key, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(key, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    per_key = tagged.groupBy(key).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r"))
    return per_key.agg(
        F.count_if((F.col("__r") == 1) & (F.col("__l") == 0)).alias("only_in_panel"),
        F.count_if((F.col("__l") == 1) & (F.col("__r") == 0)).alias("only_in_clientes"),
    )

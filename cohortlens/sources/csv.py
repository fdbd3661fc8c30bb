"""Delimited-text ingest: header CSV files to a typed table.

Spark's CSV reader recognises a single null token and its type inference would
turn a column holding ``NA`` into text. Exported spreadsheets use many spellings
of "missing", so the reader here reads every field as text, turns the empty
string and every missing-value token into NULL, and only then infers each
column's type from one aggregate over the whole input:

- ``bigint`` if the column has no NULL and every value is an integer literal;
- ``double`` if every non-NULL value is a plain decimal literal;
- ``timestamp`` if every non-NULL value is an ISO-8601 date-time (a time part is required);
- ``string`` otherwise, with the text kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import DECIMAL_LITERAL, INTEGER_LITERAL

# Field values read as missing: the empty string is handled separately. These are
# the spreadsheet and dataframe spellings of "not available", matched exactly.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# ISO-8601 date-time with a time part and an optional zone.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_delimited_text(
    spark: SparkSession, path: str, missing_tokens=MISSING_TOKENS, multi_line: bool = False
) -> DataFrame:
    """Read header CSV files as text columns with empty fields and missing tokens as NULL.

    ``multi_line`` accepts line breaks inside quoted fields. Spark then reads
    each file in one task, so it is off by default and such input should come
    as many files.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("multiLine", multi_line).csv(path)
    tokens = list(missing_tokens)
    return raw.select(
        *[
            F.when((F.col(c) == "") | F.col(c).isin(tokens), F.lit(None).cast("string"))
            .otherwise(F.col(c))
            .alias(c)
            for c in raw.columns
        ]
    )


def infer_column_types(text: DataFrame) -> dict[str, str]:
    """Choose a type per text column from one aggregate pass over the whole input."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(text.columns):
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count_if(col.isNotNull() & (~col.rlike(INTEGER_LITERAL) | col.try_cast("bigint").isNull())).alias(f"i{i}"),
            F.count_if(col.isNotNull() & ~col.rlike(DECIMAL_LITERAL)).alias(f"d{i}"),
            F.count_if(col.isNotNull() & (~col.rlike(ISO_TIMESTAMP) | col.try_cast("timestamp").isNull())).alias(f"t{i}"),
        ]
    stats = text.agg(*aggs).first()
    rows = stats["__rows"]
    types = {}
    for i, c in enumerate(text.columns):
        non_null, not_int, not_dec, not_ts = stats[f"n{i}"], stats[f"i{i}"], stats[f"d{i}"], stats[f"t{i}"]
        if non_null == rows and rows > 0 and not_int == 0:
            types[c] = "bigint"
        elif not_dec == 0:
            types[c] = "double"
        elif non_null > 0 and not_ts == 0:
            types[c] = "timestamp"
        else:
            types[c] = "string"
    return types


def apply_column_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the chosen types, keeping the header's column order."""
    return text.select(
        *[(F.col(c) if types[c] == "string" else F.col(c).cast(types[c])).alias(c) for c in text.columns]
    )


def ingest_delimited(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    missing_tokens=MISSING_TOKENS,
    multi_line: bool = False,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV files at ``source_path``, type them, write Parquet to ``target_path``, return it.

    ``types`` names the type of every column where it is known; otherwise types
    are inferred. ``multi_line`` accepts line breaks inside quoted fields.
    Writing the typed table cuts the lineage to the text files, so later
    analyses read compact columnar data instead of re-parsing text.
    """
    text = read_delimited_text(spark, source_path, missing_tokens, multi_line)
    typed = apply_column_types(text, types or infer_column_types(text))
    typed.write.mode("errorifexists").parquet(target_path)
    return spark.read.parquet(target_path)

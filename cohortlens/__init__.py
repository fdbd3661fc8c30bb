"""cohortlens: customer-churn exploration on Spark.

Plain functions over Spark DataFrames that load messy customer tables, audit and
clean them, roll a monthly churn label up to one row per customer, and compute
profiles, segment rates, correlations, distribution summaries and hypothesis
tests (chi-square with Cramer's V, Kruskal-Wallis, Mann-Whitney U).

Every operator returns a lazy DataFrame; column names, catalogs and bounds are
parameters. Modules:

- ``cohortlens.functions``: column expressions (coercion, date parsing, rounding, p-values)
- ``cohortlens.sources``: table loading, CSV ingest with type inference, scratch storage
- ``cohortlens.operators``: cleaning, quality, profile, cohort, association, ranks,
  distribution and enrichment operators
- ``cohortlens.plans``: the named analyses, each a function of (spark, data_dir)
- ``cohortlens.streaming``: incremental versions of the panel rollup and its reports
"""

__version__ = "0.1.0"

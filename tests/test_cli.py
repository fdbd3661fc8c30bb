"""The command-line runner."""

import os

from cohortlens.__main__ import main


def test_cli_writes_the_result(spark, sf0001, tmp_path):
    out = os.path.join(tmp_path, "rates")
    main(["churn_rate_by_plan", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["tipo_plan", "n_customers", "n_churn", "churn_rate"]
    assert written.count() > 0

"""Column expressions shared by the operators."""

from cohortlens.functions.numeric import (
    DECIMAL_LITERAL,
    INTEGER_LITERAL,
    coerce_numeric,
    parse_iso_date,
    percent,
    round_half_even,
)
from cohortlens.functions.pvalues import chi2_upper_tail, normal_two_sided, regularized_gamma_q

__all__ = [
    "DECIMAL_LITERAL",
    "INTEGER_LITERAL",
    "coerce_numeric",
    "parse_iso_date",
    "percent",
    "round_half_even",
    "chi2_upper_tail",
    "normal_two_sided",
    "regularized_gamma_q",
]

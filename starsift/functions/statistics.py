"""Column expressions for standard deviation, correlation, standardized regression and Student's t-test.

Undefined results are null rather than NaN, which Spark would sort above every number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import as_column
from starsift.functions.numeric import NOISE, zero_if_negligible, finite_or_null

_MIN_P_VALUE = 1e-300


def population_stddev(value: Column | str) -> Column:
    """Aggregate function: return the population standard deviation, exactly 0 when all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return Pearson's r, or null if either column is constant (where `corr` would raise)."""
    return finite_or_null(
        F.try_divide(F.covar_pop(x, y), population_stddev(x) * population_stddev(y))
    )


def pearson_from_sums(
    sxy: Column | str, sxx: Column | str, syy: Column | str
) -> Column:
    """Compute Pearson's r from centered sums of cross products and squares."""
    return finite_or_null(F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy)))


def fit_simple_regression(n: Column, r_xy: Column) -> Column:
    """Regress standardized y on standardized x and return a struct of dof, beta, t and t_textbook."""
    return _build_fit_struct(
        n - 2, beta=r_xy, r_squared=r_xy * r_xy, tolerance=F.lit(1.0)
    )


def fit_controlled_regression(
    n: Column, r_xy: Column, r_xc: Column, r_cy: Column
) -> Column:
    """Like `fit_simple_regression`, but controlling for a covariate c.

    `t` assumes x is uncorrelated with c, so it overstates significance when they are correlated.
    `t_textbook` corrects for that correlation.
    """
    tolerance = 1 - r_xc * r_xc
    partial_cov = r_xy - r_xc * r_cy
    beta = F.when(tolerance >= NOISE, partial_cov / F.greatest(tolerance, F.lit(NOISE)))
    return _build_fit_struct(
        n - 3, beta, r_squared=r_cy * r_cy + beta * partial_cov, tolerance=tolerance
    )


def student_t_p_value(t: Column | str, dof: Column | str, sides: int = 1) -> Column:
    """Return the p-value `sides` * P(T > |t|) under Student's t-distribution, or 0 if it is below 1e-300.

    Tail probabilities are computed directly, because 1 - cdf rounds to 0 long before they underflow.
    Near the center the complement is used, which stays accurate with billions of degrees of freedom.
    """
    t_squared = F.pow(t, 2)
    dof = as_column(dof).cast("double")
    half = F.lit(0.5)
    p_central = 1 - _incomplete_beta(
        F.try_divide(t_squared, dof + t_squared), half, dof / 2
    )
    p_tail = _incomplete_beta(F.try_divide(dof, dof + t_squared), dof / 2, half)
    p_value = F.when(t_squared < 4, p_central).when(t_squared >= 4, p_tail) * (
        sides / 2
    )
    return F.when(p_value < _MIN_P_VALUE, 0.0).otherwise(F.nanvl(p_value, F.lit(None)))


def _build_fit_struct(
    dof: Column, beta: Column, r_squared: Column, tolerance: Column
) -> Column:
    """Build the regression result struct. Estimates are null if dof < 1; t-statistics are null for a perfect fit."""
    beta = F.when(dof >= 1, zero_if_negligible(beta))
    t = beta * F.sqrt(dof / F.when(1 - r_squared >= NOISE, 1 - r_squared))
    return F.struct(
        dof.alias("dof"),
        beta.alias("beta"),
        t.alias("t"),
        (t * F.sqrt(tolerance)).alias("t_textbook"),
    )


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Apache Commons Math, which ships with Spark."""
    class_name = F.lit("org.apache.commons.math3.special.Beta")
    method_name = F.lit("regularizedBeta")
    return F.try_reflect(class_name, method_name, x, a, b).cast("double")

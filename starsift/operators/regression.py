"""Per-group OLS regression and multiple testing corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.statistics import (
    fit_controlled_regression,
    safe_corr,
    fit_simple_regression,
    student_t_p_value,
)
from starsift.operators.ranking import number_rows, with_running_aggregate
from starsift.operators.relational import require_fields
from starsift.workspace import (
    materialize,
    materialize_with_metrics,
    get_materialized_size,
)


def grouped_ols(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Fit the standardized slope of `y` on `x` (their correlation) for each key: key, n, dof, beta, t.

    Rows with a missing variable are dropped.
    """
    stats = (
        _select_variables(df, key, x=x, y=y)
        .groupBy(key)
        .agg(F.count("*").alias("n"), safe_corr("_x", "_y").alias("r"))
    )
    fits = stats.withColumn("fit", fit_simple_regression(F.col("n"), F.col("r")))
    return fits.select(key, "n", "fit.dof", "fit.beta", "fit.t")


def grouped_ols_controlled(
    df: DataFrame, key: str, x: str, y: str, control: str
) -> DataFrame:
    """Fit the `grouped_ols` regression with `control` as a covariate: key, n, dof, beta, t, t_textbook."""
    stats = (
        _select_variables(df, key, x=x, y=y, c=control)
        .groupBy(key)
        .agg(
            F.count("*").alias("n"),
            safe_corr("_x", "_y").alias("r_xy"),
            safe_corr("_x", "_c").alias("r_xc"),
            safe_corr("_c", "_y").alias("r_cy"),
        )
    )
    fit = fit_controlled_regression(
        F.col("n"), F.col("r_xy"), F.col("r_xc"), F.col("r_cy")
    )
    return stats.withColumn("fit", fit).select(key, "n", "fit.*")


def significance(
    df: DataFrame, t: str = "t", dof: str = "dof", n_tests: int | None = None
) -> DataFrame:
    """Add the one-sided `p` of each t value and `p_bonferroni`, which is not capped at 1.

    `n_tests` defaults to the number of rows that have a t value.
    """
    if n_tests is None:
        df, metrics = materialize_with_metrics(df, tests=F.count(t))
        n_tests = metrics["tests"]
    return df.withColumn("p", student_t_p_value(t, dof)).withColumn(
        "p_bonferroni", F.col("p") * n_tests
    )


def false_discovery_rates(tests: DataFrame, key: str, p: str = "p") -> DataFrame:
    """Add the Benjamini-Hochberg `q` to m tests that have a unique `key` and a p-value.

    With the tests sorted by ascending p, q is the minimum of p * m / rank over the current and following rows.
    """
    tests = materialize(tests)
    bound = F.col(p) * get_materialized_size(tests).rows / F.col("_position")
    ranked = number_rows(tests, [p, key], "_position").withColumn("_bound", bound)
    return with_running_aggregate(
        ranked, [F.desc("_position")], "_bound", F.min, "q"
    ).drop("_position", "_bound")


def _select_variables(df: DataFrame, key: str, **columns: str) -> DataFrame:
    numeric_df = df.select(
        key,
        *(
            F.col(name).cast("double").alias(f"_{alias}")
            for alias, name in columns.items()
        ),
    )
    return require_fields(numeric_df, numeric_df.columns[1:], keep=[key])

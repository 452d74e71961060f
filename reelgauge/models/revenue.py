"""Imputation of missing revenues from budgets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, regr_intercept, regr_slope, when

from reelgauge.functions.numbers import decimal_number
from reelgauge.operators.joins import with_totals
from reelgauge.operators.rows import with_columns_once
from reelgauge.plans.catalogue.clean import filter_valid_rows


def estimate_revenues(catalogue: DataFrame) -> DataFrame:
    """Return a ``revenue_estimate`` for each valid film with a budget but no revenue.

    Fits ``ln(revenue) = intercept + slope * ln(budget)`` by least squares on the films that have
    both amounts, and includes the model parameters in every row. The coefficients and estimates
    are null unless the training data has at least two distinct budgets.
    """
    amounts = with_columns_once(
        filter_valid_rows(catalogue).selectExpr(
            "row_no", "budget AS cost", "revenue AS takings"
        ),
        budget=decimal_number(col("cost")),
        revenue=decimal_number(col("takings")),
    ).filter("budget > 0")
    log_budget = log("budget")
    log_revenue = log("revenue")

    def null_if_constant_budget(coefficient: Column) -> Column:
        return when(F.min("budget") < F.max("budget"), coefficient)

    model = amounts.filter("revenue > 0").agg(
        null_if_constant_budget(regr_intercept(log_revenue, log_budget)).alias(
            "intercept"
        ),
        null_if_constant_budget(regr_slope(log_revenue, log_budget)).alias("slope"),
        count("*").alias("training_count"),
    )
    estimate = exp(col("intercept") + col("slope") * log_budget)
    return with_totals(amounts.filter("revenue IS NULL OR revenue <= 0"), model).select(
        "row_no", "budget", estimate.alias("revenue_estimate"), *model.columns
    )

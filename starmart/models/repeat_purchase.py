"""Propensity model for the probability that a customer orders again within a year."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    median,
    unix_date,
)

from starmart.plans.customers import purchase_history
from starmart.storage.scratch import materialize

HORIZON_MONTHS = 12
REGULARIZATION = 0.001
# Keeps ample precision while rounding away floating-point noise from task summation order.
COEFFICIENT_PLACES = 5


def predict_repeat_purchases(sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Score each customer as of ``cutoff``, alongside the actual outcome in the following year.

    A logistic regression is trained on an earlier snapshot, labeled using only sales before the
    cutoff. Later sales therefore never leak into ``probability``, and ``ordered_again`` is a valid
    holdout label.
    """
    history_df = sales_df.filter(col("sls_order_dt") < cutoff)
    training_df = materialize(
        _build_customer_snapshot(history_df, _training_cutoff(history_df, cutoff))
    )
    probability = 1 / (1 + exp(-_fit_log_odds(training_df)))
    return _build_customer_snapshot(sales_df, lit(cutoff)).select(
        "sls_cust_id",
        "recency_days",
        "total_orders",
        "total_sales",
        "ordered_again",
        probability.alias("probability"),
    )


def _training_cutoff(history_df: DataFrame, cutoff: date) -> Column:
    """Return ``cutoff`` minus a year, or the median order line date if later (short histories)."""
    [median_day] = history_df.agg(median(unix_date("sls_order_dt")).cast("int")).first()
    horizon_start = add_months(lit(cutoff), -HORIZON_MONTHS)
    return greatest(horizon_start, date_from_unix_date(lit(median_day)))


def _build_customer_snapshot(sales_df: DataFrame, cutoff: Column) -> DataFrame:
    """Build customer features as of ``cutoff``, labeled by whether they reordered within a year."""
    order_date = col("sls_order_dt")
    tenure = datediff(cutoff, F.min(order_date)).alias("tenure_days")
    labels_df = (
        sales_df.filter(
            (order_date >= cutoff) & (order_date < add_months(cutoff, HORIZON_MONTHS))
        )
        .select("sls_cust_id")
        .distinct()
        .withColumn("ordered_again", lit(True))
    )
    history_df = purchase_history(sales_df.filter(order_date < cutoff), cutoff, tenure)
    return history_df.join(labels_df, "sls_cust_id", "left").fillna(
        {"ordered_again": False}
    )


def _feature_columns() -> list[Column]:
    """Return the recency, frequency and tenure feature expressions."""
    recency = col("recency_days")
    return [recency / 365, log1p(recency), log1p("total_orders"), log1p("tenure_days")]


def _fit_log_odds(training_df: DataFrame) -> Column:
    num_customers, num_positive = training_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if num_positive in (0, num_customers):
        # Fall back to the smoothed base rate if the training set is empty or has only one class.
        return log(lit((num_positive + 1) / (num_customers - num_positive + 1)))

    features = _feature_columns()
    examples_df = training_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(examples_df)
    intercept, *weights = (
        round(float(value), COEFFICIENT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (x * weight for x, weight in zip(features, weights, strict=True)),
        lit(intercept),
    )

"""Monthly sales forecasting using a linear trend with additive monthly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, make_date, posexplode, when

from starmart.functions.arithmetic import sum_or_zero
from starmart.plans.star import Star


def forecast_subcategory_sales(
    star: Star, year: int, history_years: int = 5
) -> DataFrame:
    """Forecast monthly sales in ``year`` per ``category_id`` from the preceding full years.

    Months without sales count as 0, so all series share the same design matrix and least squares
    has a closed form. The trend is the regression of sales on the mean-centered year, and each
    month's seasonal level is its mean. A single aggregation therefore fits every series.
    """
    if history_years < 2:
        raise ValueError("a trend needs at least two years of history")
    years = range(year - history_years, year)
    mean_year = sum(years) / history_years
    sum_of_squares = 12 * sum((past_year - mean_year) ** 2 for past_year in years)

    sales = col("sales")
    sales_year = F.year("order_date")
    seasonal_levels = [
        sum_or_zero(when(F.month("order_date") == month, sales)) / history_years
        for month in range(1, 13)
    ]
    # Doubling the centered year makes it an integer, which keeps the sum exact.
    weighted_sum = sum_or_zero(
        sales.cast("decimal(20,0)") * (sales_year * 2 - int(mean_year * 2))
    )
    fitted_df = (
        star.totals("category_id", period="month", sales=(F.sum, "sales_amount"))
        .filter(sales_year.between(years[0], years[-1]))
        .groupBy("category_id")
        .agg(
            array(*seasonal_levels).alias("levels"),
            (weighted_sum.cast("double") / (2 * sum_of_squares)).alias("yearly_trend"),
        )
    )
    return fitted_df.select(
        "*", posexplode("levels").alias("position", "level")
    ).select(
        "category_id",
        make_date(lit(year), col("position") + 1, lit(1)).alias("forecast_month"),
        (col("level") + col("yearly_trend") * (year - mean_year)).alias(
            "forecast_sales"
        ),
        (col("yearly_trend") / 12).alias("monthly_trend"),
    )

"""Revenue forecasts per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.analytics import category_monthly_revenue
from ordermart.plans.build import Build

MONTHS_AHEAD = 3
MONTHS_OF_LEVEL = 3
MONTHS_OF_SHARE = 12


def month_after(month: str, n: int) -> str:
    """The month `n` months after `month`, both as 'YYYY-MM'."""
    at = int(month[:4]) * 12 + int(month[5:]) - 1 + n
    return f"{at // 12:04d}-{at % 12 + 1:02d}"


def forecast_category_revenue(b: Build, end_month: str = "2021-05") -> DataFrame:
    """Expected line revenue of each category in the three months after `end_month`.

    All categories together are expected to go on at their mean of the last
    three months; each gets the share it had over the last year. A single
    category's months vary too much to be carried on by themselves.
    """
    month, revenue = F.col("purchase_year_month"), F.greatest(F.col("revenue"), F.lit(0.0))
    since = lambda n: F.sum(F.when(month > month_after(end_month, -n), revenue).otherwise(0.0))
    history = (
        category_monthly_revenue(b)
        .where(month <= end_month)
        .groupBy("product_category_name_english")
        .agg(since(MONTHS_OF_SHARE).alias("year"), since(MONTHS_OF_LEVEL).alias("recent"))
    )
    # No revenue within a year leaves nothing to share out.
    per_year = history.agg(F.sum("recent") / MONTHS_OF_LEVEL / F.nullif(F.sum("year"), F.lit(0.0))).scalar()
    ahead = F.array(*[F.lit(month_after(end_month, n)) for n in range(1, MONTHS_AHEAD + 1)])
    return history.select(
        F.explode(ahead).alias("purchase_year_month"),
        "product_category_name_english",
        F.coalesce(F.col("year") * per_year, F.lit(0.0)).alias("forecast_revenue"),
    )

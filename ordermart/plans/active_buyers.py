"""Distinct buyers of any period, from one small summary per day.

Counts of distinct people can't be added up over days, but sketches can be merged:
a HyperLogLog sketch has at most 16 KB however many people it has seen, and the
merged sketch of many days is what one sketch over all their orders would have
been. So the orders are read once a day, and every later question about
people costs a few merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.plans.build import Build

# 2**14 registers: a standard error of 0.8%.
REGISTERS_LOG2 = 14
PERIODS = (7, 30, 90, 365)


def daily_buyers(b: Build) -> DataFrame:
    """date, people: a sketch of the people who bought on each purchase day."""
    people = b.order_people().select("original_order_id", "original_customer_unique_id")
    days = b.orders().where("purchase_date is not null").select("original_order_id", F.col("purchase_date").alias("date"))
    sketch = F.hll_sketch_agg("original_customer_unique_id", F.lit(REGISTERS_LOG2))
    return days.join(people, "original_order_id", "left").groupBy("date").agg(sketch.alias("people"))


def buyers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """people_estimate of the days from `first` to `last`, from the stored summaries alone."""
    merged = summaries.where(F.col("date").between(first, last)).agg(F.hll_union_agg("people").alias("people"))
    return merged.select(_estimate(F.col("people")).alias("people_estimate"))


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def _merged(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def active_buyers(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """date, days, people_estimate: people who bought in the last `days` days, for every day and period.

    Merging is repeated doubling: sketches of 1, 2, 4, ... days up to each date, each
    made from two of half the length. A period is two such stretches, which may
    overlap, as people seen twice count once. A year takes nine merges a day
    instead of 365. The rows are the days of the calendar, so one task holds them.
    """
    bounds = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("date"))
    found = calendar.join(summaries, "date", "left").select("date", F.col("people").alias("stretch"))
    by_date, length = Window.orderBy("date"), 1
    for days in sorted(periods):
        while 2 * length <= days:
            found = found.withColumn("earlier", F.lag("stretch", length).over(by_date))
            found = found.withColumn("stretch", _merged(F.col("stretch"), F.col("earlier"))).drop("earlier")
            length *= 2
        found = found.withColumn("earlier", F.lag("stretch", days - length).over(by_date))
        found = found.withColumn(f"last_{days}", _estimate(_merged(F.col("stretch"), F.col("earlier")))).drop("earlier")
    rows = [F.struct(F.lit(d).alias("days"), F.col(f"last_{d}").alias("people_estimate")) for d in periods]
    return found.select("date", F.inline(F.array(*rows)))

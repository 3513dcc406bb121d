"""How likely a new order is to arrive late, from what is known when it is placed.

Past orders show how often a promise of so many days was broken. Some sellers and
customer regions do worse or better than their promises explain; their factor is
late orders seen over late orders expected, drawn towards 1 while they have few.
The product of the three is an order's chance. As it is made of counts, it is
right on average, and customer care can see what it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.calendar import whole_days_between
from ordermart.plans.build import Build

# Orders younger than this may still be on their way; the delivered ones among them are the quick ones.
SETTLED_DAYS = 60
# Promises are counted together with those of this many days less or more.
NEAR_DAYS = 1
LONGEST_PROMISE = 120
# Late orders that a seller or region needs to have before its own record outweighs the general one.
PRIOR_LATE = 20.0


def _promised_days() -> Column:
    days = whole_days_between(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    return F.greatest(F.lit(-1), F.least(F.lit(LONGEST_PROMISE), days)).cast("int")


def _promise_rates(past: DataFrame) -> DataFrame:
    """promised_days, rate: the late share of orders with about that promise; the null promise has that of all.

    There is a row for each possible promise, so the table has a fixed size.
    """
    counts = past.groupBy("promised_days").agg(F.count("*").alias("n"), F.sum("is_late_delivery").alias("late"))
    days = past.sparkSession.range(-1, LONGEST_PROMISE + 1).select(F.col("id").cast("int").alias("promised_days"))
    near = Window.orderBy("promised_days").rangeBetween(-NEAR_DAYS, NEAR_DAYS)
    whole = Window.orderBy("promised_days").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One order's worth of the general share keeps promises without a record defined.
    general = F.coalesce(F.try_divide(F.sum("late").over(whole), F.sum("n").over(whole)), F.lit(0.0))
    seen = lambda c: F.coalesce(F.sum(c).over(near), F.lit(0))
    rates = days.join(counts, "promised_days", "left").select(
        "promised_days", ((seen("late") + general) / (seen("n") + 1)).alias("rate"), general.alias("general")
    )
    return rates.select("promised_days", "rate").unionByName(
        rates.agg(F.lit(None).cast("int").alias("promised_days"), F.max("general").alias("rate"))
    )


def _factors(past: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """`name`, factor: late orders against expected ones of each member, such as a seller, of past orders."""
    known = past.join(members, "original_order_id").groupBy(name)
    record = known.agg(F.sum("is_late_delivery").alias("late"), F.sum("rate").alias("expected"))
    return record.select(name, ((F.col("late") + PRIOR_LATE) / (F.col("expected") + PRIOR_LATE)).alias("factor"))


def predict_late_delivery(b: Build, since: str = "2021-05-01 00:00:00") -> DataFrame:
    """original_order_id, late_probability of every order placed from `since` on.

    Learns from orders placed before `since` and delivered before it, so nothing
    that happened later, to these or other orders, changes a probability. Missing
    estimates, lines or customer records leave their part at the general level.
    """
    start = F.lit(since).cast("timestamp_ntz")
    orders = b.orders().withColumn("promised_days", _promised_days())
    settled = start - F.make_dt_interval(F.lit(SETTLED_DAYS))
    past = orders.where(
        (F.col("order_purchase_timestamp") < settled)
        & (F.col("order_delivered_customer_date") < start)
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    new = orders.where(F.col("order_purchase_timestamp") >= start).select("original_order_id", "original_customer_id", "promised_days")
    rates = F.broadcast(_promise_rates(past))
    rated = lambda df: df.join(rates, df["promised_days"].eqNullSafe(rates["promised_days"])).drop("promised_days")
    past, out = rated(past), rated(new)
    sellers = b.items().select("original_order_id", "original_seller_id").distinct()
    regions = b.order_people().groupBy("original_order_id").agg(F.min(F.upper(F.trim("state"))).alias("state"))
    for members, name in ((sellers, "original_seller_id"), (regions, "state")):
        factor = members.join(_factors(past, members, name), name).groupBy("original_order_id").agg(F.avg("factor").alias(name))
        out = out.join(factor, "original_order_id", "left")
    chance = F.col("rate") * F.coalesce("original_seller_id", F.lit(1.0)) * F.coalesce("state", F.lit(1.0))
    return out.select("original_order_id", F.least(chance, F.lit(1.0)).alias("late_probability"))

"""Display IDs that never change, however many deliveries follow.

The first delivery's IDs are numbered as `keys.number_lookups` does. Each further
one only adds: IDs that the stored lookups don't have yet take the next free
numbers, among themselves in code-point order. What is stored is never rewritten,
each delivery adds a folder; so applying one again finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.ids import display_id
from ordermart.operators.numbering import dense_keys
from ordermart.plans.keys import LOOKUP_DOMAINS, lookup_domain
from ordermart.sources.snapshots import Snapshots, new_version

TABLE = "lookups"
DDL = "lookup string, original_id string, number long, delivery int"


class KeyStore:
    """The six lookups stored at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.tables = Snapshots(spark, location)

    def lookups(self) -> DataFrame:
        """lookup, original_id, display_id and the delivery that first had the ID."""
        ids = F.coalesce(*[F.when(F.col("lookup") == n, display_id(p, F.col("number"))) for n, (p, _) in LOOKUP_DOMAINS.items()])
        return self.tables.read(TABLE, DDL).select("lookup", "original_id", ids.alias("display_id"), "delivery")

    def extend(self, raw) -> int:
        """Gives display IDs to the IDs of a delivery that have none yet; returns how many those are.

        `raw` maps the names of the raw tables to their rows. Repeats collapse before
        they are compared with the stored IDs, and both sides are joined by ID, so
        neither a hot ID nor a large store lands in one task.
        """
        known = self.tables.read(TABLE, DDL)
        found = lookup_domain(raw, list(LOOKUP_DOMAINS)).where("original_id is not null").distinct()
        new = found.join(known, ["lookup", "original_id"], "left_anti")
        # A row for each lookup; numbers are dense, so the largest is also their count.
        last = known.groupBy("lookup").agg(F.max("number").alias("last"), F.max("delivery").alias("delivery"))
        delivery = (last.agg(F.max("delivery")).first()[0] or 0) + 1
        placed = dense_keys(new, "original_id", out="place", group="lookup").join(F.broadcast(last.drop("delivery")), "lookup", "left")
        number = F.coalesce("last", F.lit(0)) + F.col("place")
        rows = placed.select("lookup", "original_id", number.alias("number"), F.lit(delivery).alias("delivery"))
        folder = self.tables.write(rows, f"{TABLE}/{new_version()}")
        added = self.tables.spark.read.schema(DDL).parquet(f"{self.tables.location}/{folder}").count()
        if added:
            self.tables.commit({TABLE: [*self.tables.folders().get(TABLE, []), folder]})
        return added

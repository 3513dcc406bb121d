"""The build context: raw exports, their lookups and the cleaned tables.

A `Build` reads each raw export once, numbers only the lookups a job asks
for (all six together for the full build), and hands out the lazily planned
cleaned tables, facts and marts. Lookups are checkpointed when first
needed; everything else stays a lazy plan until a job acts on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.ids import display_id, id_number, packed_id, unpacked_id
from ordermart.plans import clean
from ordermart.plans.keys import LOOKUP_DOMAINS, number_lookups
from ordermart.sources.raw import RawTables, read_raw_tables


class Build:
    def __init__(self, spark: SparkSession, raw: RawTables):
        self.spark = spark
        self.raw = raw
        self._lookups: dict[str, DataFrame] = {}
        self._lookup_rows: dict[str, int] = {}
        self._memo: dict[str, DataFrame] = {}
        self._translation_rows: int | None = None
        self._keyed_by_display_id = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> Build:
        return cls(spark, read_raw_tables(spark, folder, fmt))

    def for_months(self, months: list[str]) -> Build:
        """A build of the orders of some purchase months, for marts that start from orders.

        Its cleaned tables hold packed IDs (`packed_id`), which are lighter to join by.
        """
        part = Build(self.spark, self.raw)
        tables = {name: getattr(self, name)() for name in ("orders", "items", "payments", "customers", "products")}
        tables["orders"] = tables["orders"].where(F.col("purchase_year_month").isin(months))
        for name, df in tables.items():
            part._memo[name] = df.withColumns({c: packed_id(F.col(c)) for c in df.columns if c.startswith("original_")})
        return part

    # -- lookups ---------------------------------------------------------
    def prepare_lookups(self, names: list[str] | None = None) -> None:
        """Numbers the named lookups (default: all six) in one pass and keeps them."""
        wanted = [n for n in (names or list(LOOKUP_DOMAINS)) if n not in self._lookups]
        if not wanted:
            return
        numbered, sizes = number_lookups(self.raw, wanted)
        for name in wanted:
            self._lookups[name] = numbered.where(F.col("lookup") == name).select("original_id", "number")
            self._lookup_rows[name] = int(sizes.get(name, 0))

    def lookup(self, name: str) -> DataFrame:
        """original_id, display_id of one lookup."""
        self.prepare_lookups([name])
        return self._lookups[name].select("original_id", self._display_id(name, F.col("number")).alias("display_id"))

    @staticmethod
    def _display_id(lookup: str, number: Column) -> Column:
        return display_id(LOOKUP_DOMAINS[lookup][0], number)

    def lookup_rows(self, name: str) -> int:
        self.prepare_lookups([name])
        return self._lookup_rows[name]

    def all_lookups(self) -> DataFrame:
        """lookup, original_id, display_id of all six lookups."""
        self.prepare_lookups()
        out = None
        for name in LOOKUP_DOMAINS:
            part = self.lookup(name).select(F.lit(name).alias("lookup"), "original_id", "display_id")
            out = part if out is None else out.unionByName(part)
        return out

    def with_display_id(self, df: DataFrame, key: str, lookup: str, out: str, how: str = "left") -> DataFrame:
        """Adds the display ID of column `key` from `lookup` as column `out`."""
        if self._keyed_by_display_id:
            return df.withColumn(out, self._display_id(lookup, F.col(key)))
        from ordermart.operators.joins import attach_by_key

        return attach_by_key(
            df, key, self.lookup(lookup), "original_id", {"display_id": out}, self.lookup_rows(lookup), how
        )

    def with_display_ids(self, df: DataFrame, ids: dict[str, tuple[str, str]]) -> DataFrame:
        """Adds several display IDs; `ids` maps each original ID's column to its lookup and the new column.

        Whole rows are shuffled once for each large lookup, so their IDs are packed and
        display IDs are plain numbers meanwhile.
        """
        from ordermart.operators.joins import attach_by_key

        df = df.withColumns({key: packed_id(F.col(key)) for key in ids})
        for key, (lookup, out) in ids.items():
            self.prepare_lookups([lookup])
            numbers = self._lookups[lookup].select(packed_id(F.col("original_id")).alias("id"), "number")
            df = attach_by_key(df, key, numbers, "id", {"number": out}, self.lookup_rows(lookup))
        names = {out: self._display_id(lookup, F.col(out)) for lookup, out in ids.values()}
        return df.withColumns({key: unpacked_id(F.col(key)) for key in ids} | names)

    # -- cleaned tables --------------------------------------------------
    def _keep(self, name: str, make) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = make()
        return self._memo[name]

    def translation_rows(self) -> int:
        if self._translation_rows is None:
            self._translation_rows = self.raw["raw_category_translation"].count()
        return self._translation_rows

    def orders(self) -> DataFrame:
        return self._keep("orders", lambda: clean.clean_orders(self.raw["raw_orders"]))

    def items(self) -> DataFrame:
        return self._keep("items", lambda: clean.clean_items(self.raw["raw_order_items"]))

    def payments(self) -> DataFrame:
        return self._keep("payments", lambda: clean.clean_payments(self.raw["raw_order_payments"]))

    def reviews(self) -> DataFrame:
        return self._keep("reviews", lambda: clean.clean_reviews(self.raw["raw_order_reviews"]))

    def customers(self) -> DataFrame:
        return self._keep("customers", lambda: clean.clean_customers(self.raw["raw_customers"]))

    def sellers(self) -> DataFrame:
        return self._keep("sellers", lambda: clean.clean_sellers(self.raw["raw_sellers"]))

    def products(self) -> DataFrame:
        return self._keep(
            "products",
            lambda: clean.clean_products(
                self.raw["raw_products"], self.raw["raw_category_translation"], self.translation_rows()
            ),
        )

    # Columns of the cleaned tables, as the written dimension and fact tables hold them.
    _CLEAN_FROM_WRITTEN = {
        "dim_customer": (
            "customers",
            ["original_customer_id", "original_customer_unique_id", "zip_code_prefix", "city", "state"],
        ),
        "dim_product": (
            "products",
            [
                "original_product_id",
                "product_category_name",
                "product_category_name_english",
                "product_name_length",
                "product_description_length",
                "product_photos_qty",
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            ],
        ),
        "dim_seller": ("sellers", ["original_seller_id", "zip_code_prefix", "city", "state"]),
        "fact_orders": ("orders", clean.CLEAN_ORDER_COLUMNS),
        "fact_order_items": (
            "items",
            [
                "original_order_id",
                "order_item_id",
                "original_product_id",
                "original_seller_id",
                "shipping_limit_date",
                "price",
                "freight_value",
                "item_revenue",
            ],
        ),
        "fact_payments": (
            "payments",
            ["original_order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
        ),
    }

    # The numbers in display IDs name the same things as original IDs, in far fewer bytes to shuffle.
    _DISPLAY_IDS = {
        "original_order_id": "order_display_id",
        "original_customer_id": "customer_display_id",
        "original_customer_unique_id": "customer_unique_display_id",
        "original_product_id": "product_display_id",
        "original_seller_id": "seller_display_id",
    }

    def reuse_written(self, table: str, written: DataFrame) -> None:
        """Serves a cleaned table from its written dimension or fact from now on.

        Later plans then read typed, column-pruned files from shared storage
        instead of parsing the raw text again, and their lineage starts there.
        The ID columns of these tables hold the numbers of display IDs, so plan further tables
        only when all dimensions and facts that they read have been written.
        Plans built before this call keep their own inputs.
        """
        if table not in self._CLEAN_FROM_WRITTEN:
            return
        name, columns = self._CLEAN_FROM_WRITTEN[table]
        ids = {c: id_number(F.col(self._DISPLAY_IDS[c])) for c in columns if c in self._DISPLAY_IDS}
        self._memo[name] = written.select(*[ids.get(c, F.col(c)).alias(c) for c in columns])
        self._keyed_by_display_id = True
        for derived in ("payment_totals", "order_people", "order_report_rows", "dated_lines", "categorised_lines"):
            self._memo.pop(derived, None)

    # -- shared intermediates (original IDs) -----------------------------
    def payment_totals(self) -> DataFrame:
        """original_order_id, total_revenue: payments summed per order, nulls ignored.

        Summing before any join keeps orders from multiplying by their
        payment count; partial aggregation runs map-side.
        """
        return self._keep(
            "payment_totals",
            lambda: self.payments()
            .groupBy("original_order_id")
            .agg(F.sum("payment_value").alias("total_revenue")),
        )

    def order_people(self) -> DataFrame:
        """original_order_id with each matching customer record's person and state.

        One row per (order, matching customer record); orders whose customer
        is unknown drop out.
        """
        return self._keep(
            "order_people",
            lambda: self.orders()
            .select("original_order_id", "original_customer_id")
            .join(
                self.customers().select("original_customer_id", "original_customer_unique_id", "state"),
                "original_customer_id",
            ),
        )

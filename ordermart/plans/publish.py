"""Publishing a finished build to the serving catalog.

The twelve tables of a stored build are taken as they are; nothing is computed
anew. Exports always hold some repeated records and some lines without their
order, which would break the keys and references that readers rely on. Such rows
are put aside with the reason, in a table of their own, and the rest is
published. Keys and references are then checked once more on what was written.

All versions of a table lie in one folder, and the catalog holds a view for each
table that shows its current version. Which one is current stands in the
`publications` log, so a single new file there switches all twelve tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.checks import duplicate_or_null_keys, key_text, orphan_keys
from ordermart.operators.joins import exceptions
from ordermart.plans import star
from ordermart.schemas import PUBLISHED_TABLES, TABLE_DDL
from ordermart.sources.snapshots import Snapshots, new_version

KEYS = {
    "dim_customer": "customer_display_id",
    "dim_product": "product_display_id",
    "dim_seller": "seller_display_id",
    "dim_date": "date",
    "fact_orders": "order_display_id",
    "fact_reviews": "review_row_id",
    "monthly_kpis": "purchase_year_month",
}
# Records of these may come more than once from the exports; a repeated day or month means a faulty build.
REPEATED_RECORDS = ["dim_customer", "dim_product", "dim_seller", "fact_orders"]
REFERENCES = {
    "fact_orders": {"customer_display_id": "dim_customer"},
    "fact_order_items": {
        "order_display_id": "fact_orders",
        "product_display_id": "dim_product",
        "seller_display_id": "dim_seller",
    },
    "fact_payments": {"order_display_id": "fact_orders"},
    "fact_reviews": {"order_display_id": "fact_orders"},
}
PUBLICATIONS = "publications"


class PublishBlocked(RuntimeError):
    """Keys or references are broken in what would have been published; nothing was switched."""

    def __init__(self, found: list):
        self.found = found
        super().__init__("broken keys or references, e.g. " + "; ".join(f"{r.table}.{r.column} {r.value}" for r in found))


def one_row_per_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with one of each non-null key, the others with `reason` and `row_count`).

    Only rows of repeated keys are grouped by their content; of each key the
    smallest row stays. All groupings combine before the shuffle, so a key that
    most rows share costs no more than others.
    """
    columns = [F.col(c) for c in df.columns]
    repeated = exceptions(duplicate_or_null_keys(df.select(key), key).where(F.col(key).isNotNull()).select(key))
    single = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(*df.columns)
    several = df.join(repeated, key, "left_semi").select(*df.columns)
    chosen = several.groupBy(F.col(key).alias("__key")).agg(F.min(F.struct(*columns)).alias("row")).select("row.*")
    no_key = df.where(F.col(key).isNull()).select(*columns, F.lit(1).alias("__n"))
    counted = several.select(*columns, F.lit(1).alias("__n")).unionByName(chosen.withColumn("__n", F.lit(-1))).unionByName(no_key)
    others = counted.groupBy(*df.columns).agg(F.sum("__n").alias("row_count")).where("row_count > 0")
    reason = F.when(F.col(key).isNull(), f"no {key}").otherwise(f"repeated {key}")
    return single.unionByName(chosen), others.select(reason.alias("reason"), "row_count", *columns)


def with_parents(df: DataFrame, references: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(rows whose non-null references all have a parent, the others with `reason` and `row_count`).

    `references` maps a column to the parent table, whose key has the same name.
    """
    flagged, reasons = df, []
    for column, parent in references.items():
        orphans = exceptions(orphan_keys(df.select(column), column, parent, column).select(F.col(column).alias(f"__{column}")))
        flagged = flagged.join(orphans, F.col(column) == F.col(f"__{column}"), "left")
        reasons.append(F.when(F.col(f"__{column}").isNotNull(), f"unknown {column}"))
    flagged = flagged.select(F.coalesce(*reasons).alias("reason"), F.lit(1).cast("long").alias("row_count"), *df.columns)
    return flagged.where("reason is null").select(*df.columns), flagged.where("reason is not null")


def broken_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, value, row_count) of keys that are null or repeated and references without a parent."""

    def named(found: DataFrame, table: str, column: str) -> DataFrame:
        value: Column = key_text(F.col(column))
        return found.select(F.lit(table).alias("table"), F.lit(column).alias("column"), value.alias("value"), "row_count")

    parts = [named(duplicate_or_null_keys(tables[t].select(key), key), t, key) for t, key in KEYS.items()]
    for child, references in REFERENCES.items():
        parts += [named(orphan_keys(tables[child].select(c), c, tables[p], c), child, c) for c, p in references.items()]
    return reduce(DataFrame.unionByName, parts)


def _as_declared(df: DataFrame, ddl: str) -> DataFrame:
    schema = df.sparkSession.createDataFrame([], ddl).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_build(spark: SparkSession, built_dir: str, location: str, database: str | None = None) -> DataFrame:
    """Publishes the tables that `build_processed_tables` wrote to `built_dir`, in place of all earlier ones.

    Parents come before children, whose references are judged by what was published
    of the parents. Rows put aside are kept under `location`/quarantine. If a key
    or reference is still broken, PublishBlocked is raised and readers keep the
    tables they had; so they do if the job stops midway, and a rerun starts afresh.
    Returns table_name, rows_loaded and rows_quarantined.
    """
    published, version = Snapshots(spark, location), new_version()
    tables: dict[str, DataFrame] = {}
    folders, counts = {}, []
    for name in PUBLISHED_TABLES:
        rows, aside = spark.read.parquet(f"{built_dir.rstrip('/')}/{name}"), []
        if name in REPEATED_RECORDS:
            rows, others = one_row_per_key(rows, KEYS[name])
            aside.append(others)
        if name in REFERENCES:
            rows, orphans = with_parents(rows, {c: tables[p] for c, p in REFERENCES[name].items()})
            aside.append(orphans)
        if name == "fact_reviews":
            rows = star.with_review_row_id(rows)
        folder = published.write(_as_declared(rows, TABLE_DDL[name]), f"{name}/version={version}")
        tables[name], folders[name] = spark.read.parquet(f"{published.location}/{folder}"), [folder]
        put_aside = 0
        if aside:
            folder = published.write(reduce(DataFrame.unionByName, aside), f"quarantine/{name}/version={version}")
            put_aside = spark.read.parquet(f"{published.location}/{folder}").agg(F.sum("row_count")).first()[0] or 0
        counts.append((name, tables[name].count(), put_aside))
    found = broken_rules(tables).take(5)
    if found:
        raise PublishBlocked(found)
    _define_views(spark, published, database, lambda: published.commit(folders, version))
    return spark.createDataFrame(counts, "table_name string, rows_loaded long, rows_quarantined long")


def _define_views(spark: SparkSession, published: Snapshots, database: str | None, commit) -> None:
    """Makes sure that the catalog shows the current version, and makes the new one current with `commit`."""
    prefix = f"`{database}`." if database else ""
    log = f"{prefix}{PUBLICATIONS}"
    if spark.catalog.tableExists(log.replace("`", "")):
        where = spark.sql(f"DESCRIBE FORMATTED {log}").where("col_name = 'Location'").first()["data_type"]
        if where.rpartition(":")[2].lstrip("/") == published.log_path.rpartition(":")[2].lstrip("/"):
            commit()
            spark.catalog.refreshTable(log.replace("`", ""))
            return
        spark.sql(f"DROP TABLE {log}")  # an external table: its files stay
    commit()
    spark.sql(f"CREATE TABLE {log} USING parquet LOCATION '{published.log_path}'")
    for name in PUBLISHED_TABLES:
        columns = ", ".join(c.split()[0] for c in TABLE_DDL[name].split(", "))
        spark.sql(
            f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT {columns} FROM parquet.`{published.location}/{name}` "
            f"WHERE version = (SELECT max_by(version, number) FROM {log})"
        )

"""Landing folders of raw rows, read as streams, and the stores batches append to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import RAW_COLUMNS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def raw_text_ddl(table: str) -> str:
    return ", ".join(f"`{c}` string" for c in RAW_COLUMNS[table])


def raw_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of text rows.

    The table's files are read from `folder/table/` (or `folder/table.parquet/`)
    when that folder exists, else the single file `folder/table.parquet`.
    """
    folder = folder.rstrip("/")
    # By default Spark skips files over a week older than the newest one, such as backfills that keep their file times.
    reader = spark.readStream.schema(raw_text_ddl(table)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for candidate in (f"{folder}/{table}", f"{folder}/{table}.parquet"):
        if _is_dir(spark, candidate):
            return reader.parquet(candidate)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Adds one micro-batch's rows to a store, idempotently.

    Rows go to the partition batch_id=<id> (under any other partition columns)
    with dynamic partition overwrite, so replaying the batch after a failure
    rewrites the same partitions instead of adding the rows again.
    """
    cols = list(partition_by or []) + ["batch_id"]
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows of a store (schema `ddl` includes its partition columns); empty when absent."""
    if _is_dir(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


def append_to_months(new: DataFrame, new_orders: DataFrame, orders: DataFrame, path: str, ddl: str, batch_id: int) -> None:
    """Adds a micro-batch's payments or lines to a store split by their order's purchase month.

    `orders` (original_order_id, purchase_year_month) holds all orders so far, with
    `new_orders`, those of this batch. Rows whose order hasn't come yet wait apart
    and are added when it does; orders come once, so waiting rows only need to be
    compared with new ones. What waits is written anew in each batch, in turn to one
    of two places, so a replayed batch still finds what waited before it.
    """
    spark, months = new.sparkSession, ["original_order_id", "purchase_year_month"]
    waited = read_store(spark, f"{path}-waiting/{(batch_id - 1) % 2}", ddl)
    found = [rows.join(o.select(*months, F.lit(True).alias("came")), "original_order_id", "left") for rows, o in ((new, orders), (waited, new_orders))]
    placed = found[0].unionByName(found[1])
    append_batch(placed.where("came").drop("came"), path, batch_id, ["purchase_year_month"])
    waiting = placed.where("came is null").drop("came", "purchase_year_month")
    waiting.write.mode("overwrite").parquet(f"{path}-waiting/{batch_id % 2}")


def replace_months(df: DataFrame, path: str) -> None:
    """Writes recomputed months over the result, replacing only those month partitions."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("purchase_year_month")
        .parquet(path)
    )

"""Removing repeated rows without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import exceptions
from ordermart.session import broadcast_row_limit, new_run_dir
from ordermart.sources.tables import write_parquet_table


def without_repeated_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a table, nulls alike.

    Equal rows have equal hashes, so only hashes are shuffled to find those that
    occur twice. If they are few, only their rows are compared in full, and stored;
    all others are read where they are. Otherwise all distinct rows are stored.
    """
    spark = df.sparkSession
    # The place of each value is hashed too, as nulls leave a hash as it was.
    hashed = df.withColumn("__hash", F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]))
    twice = exceptions(hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash"))
    found = twice.count()
    if not found:
        return df
    few = found <= broadcast_row_limit(spark)
    path = new_run_dir(spark, "distinct-rows")
    write_parquet_table((hashed.join(twice, "__hash", "left_semi").drop("__hash") if few else df).distinct(), path)
    stored = spark.read.schema(df.schema).parquet(path)
    return hashed.join(twice, "__hash", "left_anti").drop("__hash").unionByName(stored) if few else stored

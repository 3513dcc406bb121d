"""Writing processed tables: Parquet folders and JDBC."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


# IDs are random text, which Spark's default codec leaves as long as it is; this one halves it.
COMPRESSION = "zstd"


def write_parquet_table(df: DataFrame, path: str) -> None:
    """Writes one table as a Parquet folder, replacing an earlier one.

    Spark's commit protocol stages files and moves them only when the job
    succeeds, so a stopped write leaves no readable partial table, and the
    next run's overwrite replaces whatever the stopped one staged.
    """
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def row_count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def export_jdbc(
    tables: Iterable[tuple[str, DataFrame]],
    url: str,
    properties: dict[str, str],
    batch_size: int = 5000,
) -> list[tuple[str, int]]:
    """Appends tables to a relational database in the order given, in batches.

    Rows go from the executors straight to the database; `batch_size` rows
    travel per insert statement. Give parents before children so that the
    database's foreign keys hold at every step.
    """
    written = []
    for name, df in tables:
        df.write.option("batchsize", str(batch_size)).jdbc(url, name, mode="append", properties=properties)
        written.append((name, df.count()))
    return written

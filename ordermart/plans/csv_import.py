"""Importing the nine raw CSV exports into stored tables, all of them or none.

Files are found and read as in `sources.csv_files`. All nine are opened and their
columns checked before anything is written, and the tables change together when
all are complete, so a build never meets a mix of two nights.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import RAW_COLUMNS
from ordermart.sources.raw import RawTables
from ordermart.sources.snapshots import Snapshots, new_version


def imported_tables(spark: SparkSession, location: str) -> RawTables:
    """The raw tables of the last complete import, ready for a `Build`."""
    tables = Snapshots(spark, location)
    ddl = {name: ", ".join(f"{c} string" for c in columns) for name, columns in RAW_COLUMNS.items()}
    return RawTables.from_frames(spark, {name: tables.read(name, ddl[name]) for name in tables.folders()})


def import_csv_exports(spark: SparkSession, csv_dir: str, location: str) -> DataFrame:
    """Reads the exports in `csv_dir` and replaces the raw tables stored at `location`.

    Fails with MissingRawTable, naming what is absent, before it writes anything.
    Returns per table and column (table_name, column_name, row_count, missing_count,
    characters): rows, nulls, and the code points of all values.
    """
    exports = RawTables.from_csv(spark, csv_dir)
    exports.require_all()
    tables, version = Snapshots(spark, location), new_version()
    tables.commit({name: [tables.write(exports[name], f"{name}/{version}")] for name in exports})
    return reduce(DataFrame.unionByName, [_column_summary(name, df) for name, df in imported_tables(spark, location).items()])


def _column_summary(name: str, df: DataFrame) -> DataFrame:
    """One pass over the table; its single row is then turned into a row per column."""
    columns = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(c).isNull()).alias("missing_count"),
            F.coalesce(F.sum(F.length(c)), F.lit(0)).cast("long").alias("characters"),
        )
        for c in df.columns
    ]
    return df.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c"))

"""Stored tables that change together.

New data always goes to fresh folders. A set of tables changes when one small
file is added to its log, naming the folders that each table consists of from
then on. Readers follow the latest entry, so they see all of a change or nothing
of it, and a job that stops midway leaves only folders that no entry names.
Folders can be shared between entries: a change of one month leaves the others'
files where they are.

One job at a time may change a set of tables. Older folders stay for readers
that are still at work; remove them as your storage policy asks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.raw import path_exists
from ordermart.sources.tables import COMPRESSION

LOG_DDL = "number long, version string, folders map<string,array<string>>"


def new_version() -> str:
    return f"v{uuid.uuid4().hex}"


class Snapshots:
    """The set of tables at `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self.log_path = f"{self.location}/log"

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        if not path_exists(self.spark, self.log_path):
            return 0, {}
        row = self.spark.read.schema(LOG_DDL).parquet(self.log_path).orderBy(F.desc("number")).first()
        return (row["number"], dict(row["folders"])) if row else (0, {})

    def folders(self) -> dict[str, list[str]]:
        """The folders of each table, relative to the location; empty before the first change."""
        return self._latest()[1]

    def commit(self, folders: dict[str, list[str]], version: str | None = None) -> None:
        """From now on the tables are these, all at once; tables not named keep their folders."""
        number, before = self._latest()
        entry = [(number + 1, version or new_version(), before | folders)]
        # One task writes one file, which appears with a single rename.
        self.spark.createDataFrame(entry, LOG_DDL).coalesce(1).write.mode("append").parquet(self.log_path)

    def write(self, df: DataFrame, folder: str) -> str:
        """Writes a new folder, which no reader sees before a commit names it; returns `folder`."""
        df.write.parquet(f"{self.location}/{folder}", compression=COMPRESSION)
        return folder

    def read(self, table: str, ddl: str) -> DataFrame:
        """The table as last committed; without rows if it never was."""
        found = self.folders().get(table)
        if not found:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(*[f"{self.location}/{folder}" for folder in found])

"""Tables written once in the shared checkpoint folder to cut lineage.

`stored` computes its input a single time and reads it back from files that
all executors share. `discard` removes such a table as soon as nothing needs
it any more; tables behind a returned DataFrame stay, as the DataFrame is lazy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/ordermart-llm/{name}-{uuid.uuid4().hex}"


class Stored:
    """A table in the shared folder: `df` reads it."""

    def __init__(self, df: DataFrame, name: str):
        spark = df.sparkSession
        self.path = new_folder(spark, name)
        df.write.parquet(self.path)
        self.df = spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        """Removes the table; only ever called on a folder that this object wrote."""
        spark = self.df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    return Stored(df, name).df

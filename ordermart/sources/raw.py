"""Raw export readers.

The nightly build receives nine exports. They can be Parquet tables named
after the raw table (`raw_orders.parquet`, ...), or CSV files found by
keyword as the exporting system names them. Either way every column is read
as text and selected by name, so column order in the files does not matter
and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import RAW_COLUMNS


class MissingRawTable(FileNotFoundError):
    """A raw export the job needs is not there."""


def as_text_table(df: DataFrame, name: str) -> DataFrame:
    """Selects the declared columns of a raw table by name, cast to text."""
    missing = [c for c in RAW_COLUMNS[name] if c not in df.columns]
    if missing:
        raise MissingRawTable(f"{name} lacks columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[name]])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class RawTables(Mapping):
    """The nine raw exports as text DataFrames, read lazily and once.

    Build one from a folder of Parquet tables (`from_parquet`), a folder of
    CSV exports (`from_csv`), or DataFrames already at hand (`from_frames`).
    """

    def __init__(self, loaders: dict, spark: SparkSession):
        self._loaders = loaders
        self._frames: dict[str, DataFrame] = {}
        self.spark = spark

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, infer_schema: bool = False) -> RawTables:
        """Parquet tables `folder/<raw table>.parquet` (a file or a folder of parts).

        Exports are text, so by default their columns are read under a declared
        text schema, after checking that the files have them; `infer_schema=True`
        reads the files' own types and casts them to text instead.
        """
        folder = folder.rstrip("/")

        def loader(name: str):
            def load() -> DataFrame:
                path = f"{folder}/{name}.parquet"
                if not path_exists(spark, path):
                    raise MissingRawTable(f"raw table {name} not found at {path}")
                if infer_schema:
                    return as_text_table(spark.read.parquet(path), name)
                # Under a declared schema an absent column would read as nulls.
                absent = [c for c in RAW_COLUMNS[name] if c not in spark.read.parquet(path).columns]
                if absent:
                    raise MissingRawTable(f"{name} lacks columns {absent}")
                ddl = ", ".join(f"`{c}` string" for c in RAW_COLUMNS[name])
                return spark.read.schema(ddl).parquet(path)

            return load

        return cls({name: loader(name) for name in RAW_COLUMNS}, spark)

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str, multi_line: bool = True) -> RawTables:
        from ordermart.sources.csv_files import read_raw_csv

        return cls(
            {name: (lambda n=name: read_raw_csv(spark, folder, n, multi_line=multi_line)) for name in RAW_COLUMNS},
            spark,
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> RawTables:
        def loader(name: str):
            def load() -> DataFrame:
                if name not in frames:
                    raise MissingRawTable(f"raw table {name} not given")
                return as_text_table(frames[name], name)

            return load

        return cls({name: loader(name) for name in RAW_COLUMNS}, spark)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def __iter__(self):
        return iter(self._loaders)

    def __len__(self) -> int:
        return len(self._loaders)

    def require_all(self) -> None:
        """Fails with MissingRawTable unless all nine exports can be read."""
        for name in self._loaders:
            self[name]


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """The raw exports in `folder`, as Parquet tables or CSV exports."""
    if fmt == "parquet":
        return RawTables.from_parquet(spark, folder)
    if fmt == "csv":
        return RawTables.from_csv(spark, folder)
    raise ValueError(f"unknown raw format {fmt!r}")

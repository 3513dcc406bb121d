"""CSV exports: finding raw files by keyword, and writing or reading processed tables.

The dialect is the one spreadsheet tools write: a header line, fields
containing commas, quotes or line breaks quoted with doubled inner quotes,
white space kept. A null is an empty field and an empty text is `""`, so
both survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.raw import MissingRawTable, as_text_table
from ordermart.schemas import RAW_CSV_KEYWORDS

# Whole fields that mean "missing" in a CSV export.
MISSING_VALUES = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Read-side null marker that never occurs in data, so only empty unquoted
# fields are null and a quoted empty text stays an empty text.
_NO_NULL_TOKEN = "\u0000"


def _csv_options(multi_line: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
    }


def find_raw_csv(spark: SparkSession, folder: str, keyword: str) -> str:
    """The first match, in name order, of `*keyword*.csv` in the folder.

    It is a file, or a folder of part files, which many tasks can read at once.
    Only one is read per export: 'orders (2).csv' sorts before 'orders.csv' and
    is the one taken. Fails when none matches.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*{keyword}*.csv")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    names = sorted(str(s.getPath().toString()) for s in found)
    if not names:
        raise MissingRawTable(f"no raw CSV containing {keyword!r} in {folder}")
    return names[0]


def read_raw_csv(spark: SparkSession, folder: str, name: str, multi_line: bool = True) -> DataFrame:
    """One raw export from CSV, every column as text, selected by header name.

    Fields that are one of MISSING_VALUES, quoted or not, are null.

    `multi_line` keeps quoted line breaks inside one record (review comments);
    such a file is read by one task, so have large exports written in parts.
    """
    path = find_raw_csv(spark, folder, RAW_CSV_KEYWORDS[name])
    df = spark.read.options(**_csv_options(multi_line)).option("nullValue", _NO_NULL_TOKEN).csv(path)
    # Columns are matched by header name, not position.
    renamed = df.toDF(*[c.strip().lstrip("﻿") for c in df.columns])
    table = as_text_table(renamed, name)
    return table.select(*[F.when(~F.col(c).isin(MISSING_VALUES), F.col(c)).alias(c) for c in table.columns])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Writes one table as a CSV folder with a header, replacing an earlier one."""
    df.write.mode("overwrite").options(**_csv_options()).csv(path)


def read_csv_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Reads a CSV folder written by `write_csv_table` with its declared types."""
    return (
        spark.read.schema(ddl)
        .options(**_csv_options())
        .option("nullValue", _NO_NULL_TOKEN)
        .option("enforceSchema", "false")
        .csv(path)
    )

"""Order analytics on Spark.

Cleans raw marketplace exports (orders, order lines, payments, reviews,
customers, products, sellers, locations), gives their hash IDs readable
display IDs, builds a star schema with three monthly marts, and serves the
management reports and dashboard datasets built on them.

Every job is a plain function from DataFrames to a DataFrame, written with
built-in Spark SQL expressions so that Catalyst plans it and the work runs on
the executors.
"""

from ordermart.plans.build import Build
from ordermart.sources.raw import RawTables, read_raw_tables

__all__ = ["Build", "RawTables", "read_raw_tables"]

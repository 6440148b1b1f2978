"""Retail order-to-cash analytics and data maintenance on Spark DataFrames.

Every report and maintenance job is a function of a Spark session and a
table source (a folder of Parquet tables or an in-memory bundle) that returns
a DataFrame; nothing is collected to the driver.
"""

from orderwise.session import build_session, work_dir
from orderwise.sources.tables import Tables, tables

__all__ = ["Tables", "build_session", "tables", "work_dir"]

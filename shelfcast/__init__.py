"""Retail analytics marts on Apache Spark.

Reads a retail warehouse feed (suppliers, products, orders, order lines,
stock snapshots and purchase orders) and derives margin, customer,
supplier, demand-forecast and replenishment analytics as lazy Spark
DataFrames.
"""

from shelfcast.sources.tables import RetailTables, load_tables

__all__ = ["RetailTables", "load_tables"]

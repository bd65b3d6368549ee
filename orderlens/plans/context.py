"""Lazy access to the order tables of one data folder and their shared derivations.

A job reads each table once per :class:`OrderData` and builds derived
frames (delivered orders, order values, RFM values and segments) once; the
frames stay lazy, so Catalyst still prunes columns and pushes filters into
the scans of every query built on them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning, orders, scoring
from orderlens.sources.tables import distinct_rows, read_table


class OrderData:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Raw table as stored, read with its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def rows(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Table with exact repeated rows counted once, projected to ``columns``."""
        return distinct_rows(self.table(name), name, columns)

    @cached_property
    def delivered(self) -> DataFrame:
        """Delivered orders with their person."""
        return orders.delivered_orders(self.table("order_headers"), self.table("customers"))

    @cached_property
    def order_values(self) -> DataFrame:
        return orders.order_values(self.table("payments"))

    @cached_property
    def rfm_values(self) -> DataFrame:
        return scoring.rfm_values(self.delivered, self.order_values)

    @cached_property
    def rfm(self) -> DataFrame:
        return scoring.rfm_customer_segments(self.rfm_values)

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.table("products"), self.table("category_translation"))

"""Typed readers for the feed and star tables.

Tables are Parquet datasets named after the table inside a data folder
(``<folder>/<table>.parquet``).  Reads check the stored schema against the
declared one and fail on a missing column or a different type instead of
coercing; extra columns are allowed and pruned away by the projection.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from craftdw.functions.columns import stamp
from craftdw.schemas import FEED_SCHEMAS, SPECS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on any mismatch."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, name: str | None = None
) -> DataFrame:
    """Read a Parquet dataset and check it against the declared schema."""
    return check_schema(spark.read.parquet(path), schema, name or path)


@dataclass(frozen=True)
class Feeds:
    """The eight raw tables of the current batch, one field per table."""

    craft_market_wide: DataFrame
    craft_market_masters_products: DataFrame
    craft_market_orders_customers: DataFrame
    craft_market_orders: DataFrame
    craft_market_craftsmans: DataFrame
    craft_market_customers: DataFrame
    craft_products_orders: DataFrame
    external_customers: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


@dataclass(frozen=True)
class Star:
    """The warehouse star: three dimensions and the order fact."""

    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "Star":
        return replace(self, **tables)

    def as_of(self, ts) -> "Star":
        """The star rows stamped at or before ts (what a run at ts could see)."""
        limit = stamp(ts)
        return Star(**{n: df.filter(df["load_dttm"] <= limit) for n, df in self.tables().items()})


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the eight feed tables of a batch from a data folder."""
    return Feeds(
        **{
            name: read_table(spark, table_path(folder, name), schema, name)
            for name, schema in FEED_SCHEMAS.items()
        }
    )


def read_next_feeds(
    spark: SparkSession,
    folder: str,
    delivered: tuple[str, ...] = ("craft_market_wide", "craft_products_orders", "external_customers"),
) -> Feeds:
    """Read the batch after the current one, stored as ``next_<table>``.

    Only the ``delivered`` tables must exist; sources that sent nothing have empty feeds.
    """
    return Feeds(
        **{
            name: read_table(spark, table_path(folder, f"next_{name}"), schema, f"next_{name}")
            if name in delivered
            else spark.createDataFrame([], schema)
            for name, schema in FEED_SCHEMAS.items()
        }
    )


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the four star tables from a data folder."""
    return Star(
        **{
            name: read_table(spark, table_path(folder, name), spec.schema, name)
            for name, spec in SPECS.items()
        }
    )


def write_star(star: Star, folder: str) -> Star:
    """Write each star table to ``<folder>/<table>.parquet`` and read it back.

    The folder must be new: a table is never overwritten while a plan reads it.
    """
    spark = star.f_order.sparkSession
    out = {}
    for name, df in star.tables().items():
        path = table_path(folder, name)
        df.write.mode("errorifexists").parquet(path)
        out[name] = read_table(spark, path, SPECS[name].schema, name)
    return Star(**out)

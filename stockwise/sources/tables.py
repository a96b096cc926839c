"""Declared schemas of the source tables and a reader that enforces them.

Sources are read with their schema stated up front, never inferred, so a file
whose columns drift fails at read time instead of producing wrong numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "daily_core": T.StructType([
        T.StructField("sku_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("shopid", T.LongType()),
        T.StructField("sales", T.LongType()),
        T.StructField("flash_sales", T.LongType()),
        T.StructField("real_sales", T.StringType()),
        T.StructField("be_stock", T.LongType()),
        T.StructField("l30d_forecast", T.DoubleType()),
    ]),
    "supply_info": T.StructType([
        T.StructField("sku_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("merchandiser", T.StringType()),
        T.StructField("sourcing_status", T.IntegerType()),
        T.StructField("avg_lead_time", T.DoubleType()),
        T.StructField("stddev_lead_time", T.DoubleType()),
    ]),
    "stock_mart": T.StructType([
        T.StructField("sku_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("cogs", T.DoubleType()),
        T.StructField("color", T.StringType()),
        T.StructField("stock_on_hand", T.LongType()),
    ]),
    "item_profile": T.StructType([
        T.StructField("itemid", T.LongType()),
        T.StructField("modelid", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("shop_name", T.BinaryType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("main_cat", T.LongType()),
        T.StructField("is_b2c", T.IntegerType()),
        T.StructField("brand", T.StringType()),
    ]),
    "category_map": T.StructType([
        T.StructField("catid", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("cluster", T.StringType()),
    ]),
    "supplier_sku": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("purchase_type", T.StringType()),
        T.StructField("ctime", T.LongType()),
    ]),
    "flash_sale_item": T.StructType([
        T.StructField("itemid", T.LongType()),
        T.StructField("modelid", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("stock", T.LongType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
    ]),
    "purchase_request": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("status_text", T.StringType()),
        T.StructField("ctime", T.LongType()),
    ]),
    "purchase_request_sku": T.StructType([
        T.StructField("pr_id", T.LongType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("sourcing_status", T.IntegerType()),
    ]),
    "purchase_order": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ctime", T.LongType()),
    ]),
    "purchase_order_sku": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("confirmed_quantity", T.LongType()),
    ]),
    "inbound_sku": T.StructType([
        T.StructField("inbound_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("inbound_time", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]),
}

SOURCE_TABLES = tuple(SCHEMAS)


def status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, on any store that Spark reads; None if there is none."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return found[0] if found else None


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, on any store that Spark reads; none if it doesn't exist."""
    where = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*"))
    return [found.getPath().getName() for found in where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where) or []]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a source table under a folder of Parquet tables."""
    plain = os.path.join(root, f"{name}.parquet")
    return plain if status(spark, plain) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    A table is either one Parquet file ``<name>.parquet`` or a folder ``<name>``
    whose files may sit in nested folders (as staged stream batches do).
    """
    path = table_path(spark, root, name)
    reader = spark.read.schema(SCHEMAS[name])
    if not path.endswith(".parquet"):
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)

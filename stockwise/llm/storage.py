"""Where intermediate tables go."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share; if it is unset, the warehouse folder."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new tables in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid4().hex}"

"""Session-level helpers: shared work folders and tables written once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for work tables: the one that spark.checkpoint.dir or
    SparkContext.setCheckpointDir names, else the session's warehouse.  Both are
    reached by the driver and by every executor; no machine-local folder is used."""
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return named or f"{spark.conf.get('spark.sql.warehouse.dir')}/work"


# All folders of this process lie below one of its own.
_RUN = f"run-{uuid.uuid4().hex}"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path below this run's own part of the shared work folder."""
    return f"{work_root(spark).rstrip('/')}/{_RUN}/{label}-{uuid.uuid4().hex}"


def remove_work_tables(spark: SparkSession) -> None:
    """Delete the work tables that this process wrote, once its results are stored.

    DataFrames that the library returned before read from them and cannot be used any
    more.  Folders of other runs stay."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark).rstrip('/')}/{_RUN}")
    own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame once as parquet below the shared work folder
    and read it back, cutting its lineage.  Later passes read the written
    rows instead of recomputing an expensive parse; the table survives lost
    executors because it lives in shared storage."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

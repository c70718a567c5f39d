"""Reading document tables and storing intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.session import work_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run, below the folder that all executors share."""
    return f"{work_root(spark)}/vitalgrid-llm/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and continue from the files.

    This cuts the lineage: a lost executor never makes an earlier stage run
    again, and values such as row numbers stay what they were.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True where crc32 of the id's text falls in ``fold``; false for null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def read_stream(spark: SparkSession, tables_dir: str, name: str, batches: int = 4) -> DataFrame:
    """The files of a table as a stream that takes about ``batches`` micro-batches, however large it is."""
    table = read(spark, tables_dir, name)
    files = -(-len(table.inputFiles()) // batches) or 1
    # A stream reads folders only; as a pattern, the name stands for a single file too.
    return (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files)
            .parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]"))

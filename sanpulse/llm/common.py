"""Helpers shared by the corpus operators: tables, folds, written intermediates, spare column names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.session import checkpoint_root, ship_package
from sanpulse.sources.tables import bounded_broadcast

BATCH_BYTES = 32 * 1024 * 1024


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus, read whole."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo the number of folds; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds), F.lit(0))


def written(df: DataFrame, job: str) -> DataFrame:
    """The rows written to the cluster's shared folder and read back.

    Cuts the lineage: what follows neither recomputes the plan nor depends on
    the executors that made the rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{job}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """The side of a join over few keys: written once, broadcast up to a million rows, joined by a shuffle beyond."""
    return bounded_broadcast(df, max_rows=1_000_000, staged=True)


def python_ready(spark: SparkSession) -> None:
    """Ship the package to the executors and bound the bytes of an Arrow batch, so that long texts come in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shuffle_width(spark: SparkSession) -> int:
    """Partitions of a shuffle, as the session sets them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spare(taken: Iterable[str], wanted: str) -> str:
    """The wanted column name, lengthened until no taken name equals it in any letter case."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted += "_"
    return wanted

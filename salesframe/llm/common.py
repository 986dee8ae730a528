"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.session import new_run_dir, ship_package


# The folder of every table that was written here and is still in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table of the corpus folder; the package is shipped to the workers."""
    ship_package(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage with a copy that outlives executors, and gives the
    planner the real size of the table, so that it broadcasts small ones only.
    The shuffle files behind it are dropped at once rather than when the driver
    happens to collect its garbage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` made, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Two never-null columns that tell rows apart even where ids repeat.

    Rows with equal id and equal text share a key, which is harmless: every
    decision taken for one of them holds for the other.
    """
    return [F.coalesce(F.col(id_column).try_cast("bigint"), F.lit(0)).alias("key_id"),
            F.xxhash64(F.col(id_column).cast("string"), F.col(text_column)).alias("key_text")]


KEY = ["key_id", "key_text"]


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Bring rows with equal ``columns`` together, sorted by them, for work that
    is heavy for its bytes: small partitions are not merged into fewer tasks."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *columns).sortWithinPartitions(*columns)


def runs(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Groups of two or more rows of a partition sorted by ``key``, also those cut by a batch's end.

    A group is given as its columns: slices of arrays, which cost far less than
    slices of a data frame where groups are many and small.
    """
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        columns = {name: batch[name].to_numpy() for name in batch}
        if rest is not None:
            columns = {name: np.concatenate([rest[name], column]) for name, column in columns.items()}
        changes = [columns[k][1:] != columns[k][:-1] for k in key]
        starts = [0, *(np.flatnonzero(np.logical_or.reduce(changes)) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                yield {name: column[start:end] for name, column in columns.items()}
        rest = {name: column[starts[-1]:] for name, column in columns.items()}
    if rest is not None and len(rest[key[0]]) > 1:
        yield rest

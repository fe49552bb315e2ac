"""Catalog tables and Parquet result tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
               path: str | None = None) -> DataFrame:
    """Replace a catalog table by the rows of ``df``; return the stored table.

    The rows are written under another name first, so a failed write leaves the
    old table as it was, and ``df`` may read the table it replaces. With
    ``path`` the files live there (an external table); it must be a folder that
    the old table does not use. Otherwise they live in the session's warehouse.
    """
    spark = df.sparkSession
    written = f"{name}_{uuid.uuid4().hex}"
    if partition_by:
        # Rebalance on the partition columns: adaptive execution then sizes the
        # write tasks so each writes a few large files into few partitions,
        # instead of every task writing a small file into every partition.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(written)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {name}")
    return spark.table(name)


def append_run(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to the result table ``name``, creating it on first use; return the rows of this run.

    The table lies in the session's warehouse folder and keeps the rows of all
    runs, told apart by its column ``run_id``.
    """
    spark, run_id = df.sparkSession, str(uuid.uuid4())
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/results/{name}"
    with_task_id(df, run_id, "run_id").write.mode("append").parquet(folder)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, folder, "parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name).where(F.col("run_id") == run_id).drop("run_id")


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append ``df`` to a Parquet table at ``path`` and return what was written there."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_task_id(df: DataFrame, task_id: str | None = None, col: str = "task_id") -> DataFrame:
    """Tag every row with one run id: ``task_id``, or a random UUID drawn once for the run."""
    return df.withColumn(col, F.lit(task_id or str(uuid.uuid4())))


def preview(df: DataFrame, n: int = 10) -> StreamingQuery | None:
    """Print the first ``n`` rows; of a streaming DataFrame, those of every micro-batch, by the query returned."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", str(n)).option("truncate", "false").start()
    df.show(n, truncate=False)
    return None

"""Appending results to a SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options: str) -> None:
    """Append ``df`` to ``table`` at ``url``.

    Every task writes its own partition in batched inserts of ``batch_size``
    rows; nothing is gathered on the driver. Connection settings such as
    ``user``, ``password`` and ``driver`` pass through ``options``.
    """
    (df.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
     .options(**options).save())

"""Near-duplicate vectors by an exact range join in metric cells.

Vectors are compared within a label by cosine. On unit vectors a least cosine is
a greatest distance, so this is a range join. Pivot vectors divide each label
into cells: a vector is at home in the cell of its nearest pivot. A neighbour in
another cell lies beyond the plane halfway between both pivots, so by the
triangle inequality only vectors within the range of that plane are copied into
the other cell. Every vector then meets all its neighbours in its home cell, and
cells are joined independently, large ones in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clicklens.llm.graph import connected_components
from clicklens.llm.stored import stored

MIN_COSINE = 0.98
# A cell is sized for one task; a label takes as many pivots as its vectors need, up to the limit. Vectors
# beyond that make cells that are joined in several blocks.
CELL_ROWS, MAX_PIVOTS = 8192, 256


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length 1."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> list[np.ndarray]:
    """The home cell of every unit vector, followed by the other cells with room for neighbours within ``reach``."""
    cosines = vectors @ pivots.T
    home = cosines.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    # The distance to the plane between two pivots is the difference of the cosines over the pivots' distance.
    near = cosines.max(axis=1, keepdims=True) - cosines <= (reach + 1e-9) * apart
    near[np.arange(len(home)), home] = False
    return [np.append(h, np.flatnonzero(row)) for h, row in zip(home, near)]


def choose_pivots(sample: list, reach: float) -> np.ndarray:
    """Unit vectors of ``sample`` that lie apart, so that no group of near copies is cut by many planes."""
    vectors = unit(np.array(sample))
    chosen = vectors[:1]
    for vector in vectors[1:]:
        if (chosen @ vector).max() < 1 - (4 * reach) ** 2 / 2:
            chosen = np.vstack([chosen, vector])
    return chosen


def linked_groups(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and columns of every group that links connect, given which row is linked with which column."""
    open_rows, open_columns = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        rows, columns, new_rows = [], [], np.array([start])
        while len(new_rows):
            open_rows[new_rows] = False
            rows.append(new_rows)
            new_columns = np.flatnonzero(linked[new_rows].any(axis=0) & open_columns)
            open_columns[new_columns] = False
            columns.append(new_columns)
            new_rows = np.flatnonzero(linked[:, new_columns].any(axis=1) & open_rows)
        yield np.concatenate(rows), np.concatenate(columns)


def join_block(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Links of the vectors at home in one block, and ``root``, the smallest id of each vector's group there.

    Rows with ``side`` 0 meet each other, those with -1 meet those with 1.
    """
    ids, copies, side = (rows[c].to_numpy() for c in ("id", "copies", "side"))
    vectors = unit(rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    linked = np.empty((len(left), len(right)), dtype=bool)
    links, roots = np.zeros(len(ids), dtype=np.int64), ids.copy()
    for start in range(0, len(left), 1024):
        part = slice(start, start + 1024)
        linked[part] = vectors[left[part]] @ vectors[right].T >= min_cosine
        links[left[part]] = linked[part] @ copies[right]
        if side.any():
            links[right] += copies[left[part]] @ linked[part]
    for group_left, group_right in linked_groups(linked):
        members = np.append(left[group_left], right[group_right])
        roots[members] = ids[members].min()
    return pa.table({"x": rows["x"], "y": rows["y"], "id": ids, "links": links * rows["home"].to_numpy(), "root": roots})


def in_cells(distinct: DataFrame, n_pivots: int, reach: float) -> DataFrame:
    """``distinct`` with ``cell`` and ``home``, one row for every cell that a vector belongs to."""
    sample = [r.vector for r in distinct.orderBy("x", "y").select("vector").limit(n_pivots).collect()]
    pivots = choose_pivots([v for v in sample if len(v) == len(sample[0])], reach)

    @F.pandas_udf(ArrayType(LongType()))
    def cells(vectors: pd.Series) -> pd.Series:
        found = pd.Series([np.zeros(1, dtype=np.int64)] * len(vectors))
        fits = np.flatnonzero(vectors.map(len) == pivots.shape[1])
        if len(fits):
            found.iloc[fits] = cells_of(unit(np.stack(vectors.iloc[fits])), pivots, reach)
        return found

    placed = distinct.select("*", F.posexplode(cells("vector")).alias("place", "cell"))
    return stored(placed.withColumn("home", (F.col("place") == 0).cast("int")).drop("place"))


def in_blocks(placed: DataFrame, cell_rows: int) -> DataFrame:
    """``placed`` with ``block`` and ``side``: all pairs of slices of a cell that is too large for one task."""
    cell = ["label", "n_dims", "cell"]
    slices = placed.groupBy(*cell).agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("slices"))
    own = F.pmod(F.col("x"), F.col("slices")).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.struct(
        (F.least(own, other) * F.col("slices") + F.greatest(own, other)).alias("block"),
        F.signum(own - other).cast("int").alias("side")))
    return placed.join(slices, cell).select("*", F.inline(blocks)).drop("slices")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and one that is not zero."""
    return (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Links join vectors of one ``label`` and length whose cosine is at least
    ``min_cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links. Equal vectors
    count as one in the search. Rows without an id, a label or a usable vector are
    linked with nothing. Different vectors must have different ids.
    """
    reach = float(np.sqrt(2 - 2 * min_cosine))
    x, y = F.xxhash64("label", "vector"), F.xxhash64("vector", "label")
    named = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    wanted = named.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    distinct = stored(wanted.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                      .select("*", x.alias("x"), y.alias("y"), F.size("vector").alias("n_dims")))
    largest = distinct.groupBy("label", "n_dims").count().agg(F.max("count")).first()[0] or 0
    if largest <= cell_rows:
        blocks = distinct.select("*", *[F.lit(0).alias(c) for c in ("cell", "block", "side")], F.lit(1).alias("home"))
    else:
        blocks = in_blocks(in_cells(distinct, min(-(-largest // cell_rows), MAX_PIVOTS), reach), cell_rows)

    def join(rows: pa.Table) -> pa.Table:
        return join_block(rows, min_cosine)

    found = blocks.groupBy("label", "n_dims", "cell", "block").applyInArrow(
        join, "x long, y long, id long, links long, root long")
    if largest > cell_rows:
        found = stored(found)
        groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        found = (found.groupBy("x", "y", "id").agg(F.sum("links").alias("links"))
                 .join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .select("x", "y", "links", F.coalesce("component", "id").alias("root")))
    # Only usable vectors have a match: the hashes of others are null.
    keys = named.select("vec_id", *[F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                                           & usable(F.col("vector")), h).alias(c) for c, h in (("x", x), ("y", y))])
    return keys.join(found, ["x", "y"], "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate links and component of every embedding, and whether it is the one to keep."""
    found = vector_links(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))

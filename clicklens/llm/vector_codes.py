"""Compressing vectors to short codes with codebooks from a dual-tree Lloyd iteration.

A vector is cut into equal parts, and every part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks start as the parts of
the vectors with the smallest ids and are refined by Lloyd rounds: assign every
part to its nearest entry, then move every entry to the mean of its parts.

Parts and entries are held in trees, as blocks of neighbours along a Z-order
curve with their bounding boxes. Distance bounds between two boxes rule out most
pairs of blocks, a block with one entry left is assigned as a whole through its
cached sum, and only the remaining parts are compared one by one. All of this
runs on integers, so that results do not depend on how Spark splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Squares of differences and their sums must fit into 64 bits.
MAX_COMPONENT = 2**20
LEAF, FANOUT = 8, 4


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each of ``first`` on, ``count`` of them each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def z_order(points: np.ndarray) -> np.ndarray:
    """The order of integer ``points`` along a Z-order curve through their bounding box."""
    low, dims = points.min(axis=0), points.shape[1]
    spread = int((points - low).max(initial=0))
    bits = min(62 // dims, 16) or 1
    cells = (points - low) >> max(spread.bit_length() - bits, 0)
    key = np.zeros(len(points), dtype=np.int64)
    for bit in range(min(bits, spread.bit_length()) - 1, -1, -1):
        for d in range(dims):
            key = (key << 1) | ((cells[:, d] >> bit) & 1)
    return np.argsort(key, kind="stable")


class Tree:
    """Points in Z-order; a node of level ``k`` holds ``leaf * FANOUT**k`` neighbours, the top level is one node."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = z_order(points)
        self.points = points[self.order]
        self.starts = [np.arange(0, len(points), leaf)]
        first = self.starts[0]
        self.low, self.high, self.sums = ([f.reduceat(self.points, first)] for f in (np.minimum, np.maximum, np.add))
        while len(self.starts[-1]) > 1:
            first = np.arange(0, len(self.starts[-1]), FANOUT)
            self.starts.append(self.starts[-1][first])
            for levels, f in ((self.low, np.minimum), (self.high, np.maximum), (self.sums, np.add)):
                levels.append(f.reduceat(levels[-1], first))

    def sizes(self, level: int) -> np.ndarray:
        return np.diff(np.append(self.starts[level], len(self.points)))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes one level below each of ``nodes``, and for each of them the place of its parent there."""
        first = nodes * FANOUT
        count = np.minimum(FANOUT, len(self.starts[level - 1]) - first)
        return spread(first, count), np.repeat(np.arange(len(nodes)), count)


def possible_pairs(parts: Tree, level: int, entries: Tree, entry_level: int, node: np.ndarray,
                   entry: np.ndarray) -> np.ndarray:
    """Which pairs of nodes may hold a part and its nearest entry; expects pairs sorted by ``node``.

    A pair goes if another one is nearer for sure. Equally near ones stay.
    """
    nearest, farthest = 0, 0
    for low, high, entry_low, entry_high in zip(parts.low[level].T, parts.high[level].T, entries.low[entry_level].T,
                                                entries.high[entry_level].T):
        below, above = entry_low[entry] - high[node], low[node] - entry_high[entry]
        # The gap between the boxes, and the distance between their outer sides.
        nearest = nearest + np.maximum(0, np.maximum(below, above)) ** 2
        farthest = farthest + np.maximum(entry_high[entry] - low[node], high[node] - entry_low[entry]) ** 2
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    return nearest <= np.repeat(np.minimum.reduceat(farthest, first), np.diff(np.append(first, len(node))))


def nearest_entries(parts: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry for every part in tree order, ties to the lower one, and the entries' sums.

    The sums hold one row per entry: the sum of its parts and how many they are.
    """
    entries = Tree(codebook, 1)
    chosen = np.zeros(len(parts.points), dtype=np.int64)
    sums = np.zeros((len(codebook), codebook.shape[1] + 1), dtype=np.int64)
    level, entry_level = len(parts.starts) - 1, len(entries.starts) - 1
    node, entry = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    while len(node):
        if entry_level:
            entry, parent = entries.children(entry_level, entry)
            node, entry_level = node[parent], entry_level - 1
        keep = possible_pairs(parts, level, entries, entry_level, node, entry)
        node, entry = node[keep], entry[keep]
        if not entry_level:
            changes = node[1:] != node[:-1]
            alone = np.append(True, changes) & np.append(changes, True)
            whole, winner = node[alone], entries.order[entry[alone]]
            first, count = parts.starts[level][whole], parts.sizes(level)[whole]
            chosen[spread(first, count)] = np.repeat(winner, count)
            np.add.at(sums, winner, np.column_stack([parts.sums[level][whole], count]))
            node, entry = node[~alone], entry[~alone]
        if level:
            below, parent = parts.children(level, node)
            order = np.argsort(below, kind="stable")
            node, entry, level = below[order], entry[parent[order]], level - 1
        elif not entry_level:
            settle_single_parts(parts, entries, node, entry, chosen, sums)
            break
    return chosen, sums


def settle_single_parts(parts: Tree, entries: Tree, node: np.ndarray, entry: np.ndarray, chosen: np.ndarray,
                        sums: np.ndarray) -> None:
    """Compares every part of the undecided leaves ``node`` with the entries left for them."""
    leaf, first = np.unique(node, return_index=True)
    count = parts.sizes(0)[leaf]
    # One row per leaf and entry, one column per part; a short leaf repeats its last part.
    places = parts.starts[0][leaf][:, None] + np.minimum(np.arange(LEAF), count[:, None] - 1)
    pairs = np.diff(np.append(first, len(node)))
    number = entries.order[entry][:, None]
    distance = sum((np.repeat(x[places], pairs, axis=0) - y[entry][:, None]) ** 2
                   for x, y in zip(parts.points.T, entries.points.T))
    least = np.repeat(np.minimum.reduceat(distance, first), pairs, axis=0)
    winner = np.minimum.reduceat(np.where(distance == least, number, len(entries.points)), first)
    real = np.arange(LEAF) < count[:, None]
    part, winner = places[real], winner[real]
    chosen[part] = winner
    np.add.at(sums, winner, np.column_stack([parts.points[part], np.ones(len(part), dtype=np.int64)]))


def integer_parts(vectors: pd.Series) -> np.ndarray:
    """The components times ``SCALE``, rounded down, by vector, part and place in the part."""
    values = np.stack(vectors).astype(np.float64)
    if np.abs(values).max() > MAX_COMPONENT:
        raise ValueError(f"vector components beyond {MAX_COMPONENT} cannot be compressed")
    return np.floor(values * SCALE).astype(np.int64).reshape(len(values), PARTS, -1)


def assign(vectors: pd.Series, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entry numbers and squared distances for every vector and part, and each codebook's sums."""
    parts = integer_parts(vectors)
    numbers, sums = np.empty(parts.shape[:2], dtype=np.int64), []
    for i, codebook in enumerate(codebooks):
        tree = Tree(parts[:, i], LEAF)
        numbers[tree.order, i], moved = nearest_entries(tree, codebook)
        sums.append(moved)
    chosen = codebooks[np.arange(len(codebooks)), numbers]
    return numbers, ((parts - chosen) ** 2).sum(axis=2), np.stack(sums)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` has only finite components and can be cut into ``PARTS``.

    All usable vectors must have one length and components of at most
    ``MAX_COMPONENT``; others fail the job instead of getting wrong codes.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)
                          & (F.size("embedding") % PARTS == 0))


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of integers by part position, entry and component, learnt from all usable rows.

    Starts from the ``ENTRIES`` smallest ``vec_id``; fewer rows give fewer entries.
    Each round sends one sum per entry and component to the driver, whatever the
    number of vectors. An entry without parts stays where it is.
    """
    first = vectors.orderBy("vec_id", "embedding").select("embedding").limit(ENTRIES).toPandas()["embedding"]
    if not len(first):
        return np.zeros((PARTS, 0, 0), dtype=np.int64)
    codebooks = integer_parts(first).transpose(1, 0, 2)
    for _ in range(rounds):
        def block_sums(batches: Iterator[pd.DataFrame], codebooks: np.ndarray = codebooks) -> Iterator[pd.DataFrame]:
            total = sum(assign(b["embedding"], codebooks)[2] for b in batches if len(b))
            if np.ndim(total):
                yield pd.DataFrame({"slot": np.arange(total.size), "value": total.ravel()})

        moved = (vectors.select("embedding").mapInPandas(block_sums, "slot long, value long")
                 .groupBy("slot").agg(F.sum("value").alias("value")).orderBy("slot").toPandas())
        sums = moved["value"].to_numpy().reshape(*codebooks.shape[:2], -1)
        count = sums[:, :, -1:]
        codebooks = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """All rows and columns of ``vectors`` with ``code`` and ``code_error`` of ``embedding``.

    ``code`` has two hexadecimal digits per part, ``code_error`` is the squared
    distance to the entries in units of ``1 / SCALE``.
    """
    @F.pandas_udf(StructType().add("code", StringType()).add("code_error", LongType()))
    def encode(embeddings: pd.Series) -> pd.DataFrame:
        if not len(embeddings):
            return pd.DataFrame({"code": [], "code_error": []})
        numbers, errors, _ = assign(embeddings, codebooks)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in numbers.astype(np.uint8)],
                             "code_error": errors.sum(axis=1)})

    coded = vectors.select(F.struct("*").alias("row"), encode("embedding").alias("coded"))
    return coded.select(*[F.col("row")[c].alias(c) for c in vectors.columns if c not in ("code", "code_error")],
                        "coded.code", "coded.code_error")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every usable vector, its error, the error of all vectors with its label and the codebooks' digest."""
    vectors = usable_vectors(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label"))
    codebooks = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = compress_vectors(vectors, codebooks).select("vec_id", "label", "code", F.col("code_error").alias("error"))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Mixing sources to target weights by dependent rounding of copy counts.

A document of a source that should fill ``target`` words from ``size`` words
is taken ``target / size`` times. The whole part is fixed; the fractional part
is rounded so that each source's total stays at its target: two documents at a
time exchange words until one of them needs no rounding any more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.stored import stored
from clicklens.llm.text import words

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
GROUP_ROWS = 10_000
# Documents among which the best way to meet a target is searched in the end.
EXACT_ROWS = 200


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = WEIGHTS) -> dict:
    """Words to take from each source: shares by weight, at most three times its own words.

    Sources are ordered by name, null last, and take the weights in turn. What
    a full source cannot hold is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(order)}
    limit = {name: MAX_COPIES * size for name, size in order}
    targets, left, open_sources = {}, float(sum(size for _, size in order)), set(weight)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= limit[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: float(limit[s]) for s in full}
        left -= sum(limit[s] for s in full)
        open_sources -= full
    return targets


def pivot(fractions: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Rounds fractions to 0 or 1, keeping the sum of size times fraction; one may stay open."""
    out, k = fractions.astype(float).copy(), -1
    for i in np.flatnonzero((out > 0) & (out < 1)):
        if k < 0:
            k = i
            continue
        a, b, sa, sb = out[k], out[i], sizes[k], sizes[i]
        to_k, to_i = min((1 - a) * sa, b * sb), min(a * sa, (1 - b) * sb)
        if draws[i] * (to_k + to_i) < to_i:
            fixed_k = (1 - a) * sa <= b * sb
            out[k], out[i] = (1.0, b - to_k / sb) if fixed_k else (a + to_k / sa, 0.0)
        else:
            fixed_k = a * sa <= (1 - b) * sb
            out[k], out[i] = (0.0, b + to_i / sb) if fixed_k else (a - to_i / sa, 1.0)
        out[[k, i]] = np.clip(out[[k, i]], 0, 1)
        k = next((j for j in (i, k) if 0 < out[j] < 1), -1)
    return out


def closest_subset(sizes: list[int], wanted: int) -> list[int]:
    """The places of sizes whose sum comes nearest to ``wanted``; among equally near sums the smaller one."""
    # Bit ``n`` of the k-th number tells whether some of the first k sizes add up to n.
    sums, most = [1], (1 << (2 * wanted + 1)) - 1
    for size in sizes:
        sums.append((sums[-1] | sums[-1] << size) & most)
    below = (sums[-1] & ((1 << (wanted + 1)) - 1)).bit_length() - 1
    above = sums[-1] >> wanted
    total = wanted + (above & -above).bit_length() - 1 if above else below
    if total - wanted >= wanted - below:
        total = below
    found = []
    for i in range(len(sizes) - 1, -1, -1):
        if not sums[i] >> total & 1:
            found.append(i)
            total -= sizes[i]
    return found


def close_last(fractions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rounds the one fraction that stayed open and makes up for the difference with other documents.

    The document is left out or taken, whichever the others can make up for better
    by changing from 0 to 1 or from 1 to 0: long ones while they fit, then the
    best choice among the ``EXACT_ROWS`` shortest.
    """
    best = None
    for k in np.flatnonzero((fractions > 0) & (fractions < 1)):
        for end in (0.0, 1.0):
            missing = int(round((fractions[k] - end) * sizes[k]))
            left, changed = abs(missing), [k]
            free = np.flatnonzero((fractions == (missing < 0)) & (sizes > 0))
            free = free[np.argsort(-sizes[free], kind="stable")]
            for i in free[:-EXACT_ROWS]:
                if sizes[i] <= left:
                    changed.append(i)
                    left -= sizes[i]
            shortest = free[-EXACT_ROWS:]
            changed.extend(shortest[closest_subset(sizes[shortest].tolist(), int(left))])
            out = fractions.copy()
            out[changed] = float(missing > 0)
            out[k] = end
            error = abs((out - fractions) @ sizes)
            if best is None or error < best[0]:
                best = error, out
    return fractions if best is None else best[1]


def _round_groups(rows: DataFrame, last: bool, level: int) -> DataFrame:
    """Rounds within each (source, group); with ``last`` no fraction stays open."""
    def round_group(table: pa.Table) -> pa.Table:
        # Long documents first, so that short ones are left to exchange words with.
        table = table.sort_by([("size", "descending"), ("ticket", "ascending")])
        draws = np.random.default_rng([level, table["ticket"][0].as_py() & 0x7FFFFFFFFFFFFFFF]).random(len(table))
        fraction = pivot(table["fraction"].to_numpy(), table["size"].to_numpy(), draws)
        if last:
            fraction = close_last(fraction, table["size"].to_numpy())
        return table.set_column(table.schema.get_field_index("fraction"), "fraction", pa.array(fraction, pa.float64()))

    return rows.groupBy("source", "group").applyInArrow(round_group, rows.schema)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every row.

    The draws depend on ids and sizes only, so reruns agree. Documents are dealt
    into groups of about ``GROUP_ROWS`` by id hash; each group leaves at most
    one open fraction, and those are rounded among themselves level by level.
    One row per source reaches the driver. Texts without words (null or empty)
    are taken 0 times; an empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = source_targets([(r.source, r.size) for r in totals], weights)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, r.size, targets[r.source], -(-r.n // GROUP_ROWS)) for r in totals],
        "source string, source_size long, target double, groups long")
    named = plan.withColumnRenamed("source", "name")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (sized.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("ticket", F.xxhash64("doc_id", "size", "source"))
            .withColumn("whole", F.when(F.col("size") > 0, F.floor(wanted)).otherwise(F.lit(0)).cast("int"))
            .withColumn("fraction", F.when(F.col("size") > 0, wanted - F.floor(wanted)).otherwise(F.lit(0.0)))
            .withColumn("group", F.pmod("ticket", "groups")))
    most, level, done = max([1, *(-(-r.n // GROUP_ROWS) for r in totals)]), 0, []
    while True:
        rounded = stored(_round_groups(rows, most == 1, level))
        if most == 1:
            break
        is_open = (F.col("fraction") > 0) & (F.col("fraction") < 1)
        done.append(rounded.filter(~is_open))
        most, level = -(-most // GROUP_ROWS), level + 1
        rows = rounded.filter(is_open).withColumn("group", F.floor(F.col("group") / GROUP_ROWS))
    for part in done:
        rounded = rounded.unionByName(part)
    return rounded.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("whole") + F.col("fraction").cast("int")).alias("copies"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, numbered by ``copy`` from 1.

    Rows that share an id are taken equally often. A ``copy`` column of ``docs`` is replaced.
    """
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    repeated = docs.select(F.struct("*").alias("row")).join(
        taken.filter("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("id")))
    return repeated.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"],
                           F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

"""Job conditions: date bounds and a target page path per task.

A condition is a JSON object with ``startDate``, ``endDate`` (inclusive,
``yyyy-MM-dd``; missing, null or empty means open) and ``targetPageFlow``
(a comma-separated page path).

Conditions are joined to the data rather than looped over on the driver:
each task's range is expanded into the days it covers, clamped to the days
present in the data, and the data is equi-joined to those (task, day) rows.
Tasks with the same clamped range share one range id, so work that depends
only on the range runs once per distinct range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.schemas import CONDITION_PARAMS


def parse_task_conditions(conditions: DataFrame) -> DataFrame:
    """``task_id, start_date, end_date, path``; a start after the end is kept as given."""
    p = F.from_json("params_json", CONDITION_PARAMS).alias("p")

    def bound(name):
        return F.nullif(F.col(f"p.{name}"), F.lit("")).try_cast("date")

    path = F.transform(F.split(F.col("p.targetPageFlow"), ",", -1), lambda x: x.try_cast("long"))
    return (conditions.select("task_id", p)
            .select("task_id", bound("startDate").alias("start_date"), bound("endDate").alias("end_date"),
                    path.alias("path")))


def _range_id(start, end):
    """A compact id of a clamped date range: both days since the epoch packed in one long."""
    return F.unix_date(start).cast("long") * F.lit(1_000_000) + F.unix_date(end).cast("long")


def task_days(parsed: DataFrame, days: DataFrame) -> DataFrame:
    """``task_id, range_id, date``: every present day inside each task's range.

    ``days`` holds the distinct days of the data (column ``date``). Open bounds
    take the first or last present day, so the expansion never outgrows the
    span of the data. A task whose range is empty gets no rows.
    """
    lo = days.select(F.min("date")).scalar()
    hi = days.select(F.max("date")).scalar()
    s = F.greatest(F.coalesce("start_date", lo), lo)
    e = F.least(F.coalesce("end_date", hi), hi)
    expanded = (parsed.select("task_id", s.alias("s"), e.alias("e"))
                .where(F.col("s") <= F.col("e"))
                .select("task_id", _range_id(F.col("s"), F.col("e")).alias("range_id"),
                        F.explode(F.sequence("s", "e")).alias("date")))
    return expanded.join(days.select("date").distinct(), "date", "left_semi")


def range_days(tdays: DataFrame) -> DataFrame:
    """``range_id, date`` of the distinct clamped ranges."""
    return tdays.select("range_id", "date").distinct()


def task_hops(parsed: DataFrame) -> DataFrame:
    """``task_id, from_page, to_page``: the distinct adjacent pairs of each task's path."""
    pairs = F.arrays_zip(F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))),
                         F.slice("path", 2, F.greatest(F.size("path") - 1, F.lit(0))))
    return (parsed.select("task_id", F.explode(pairs).alias("h"))
            .select("task_id", F.col("h.0").alias("from_page"), F.col("h.1").alias("to_page"))
            .where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())
            .distinct())

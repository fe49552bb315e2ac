"""Jobs run once per job condition (task): category top 10, session top 10,
page flow and page dwell, each over the task's date range.

All tasks run in one plan. The action log is pre-aggregated per filing day
where the result allows it (category counts, page visits), so its size no
longer matters when the days are summed per task. Session-ordered results
(transitions, dwell) depend on which rows a range keeps: sessions filed on a
single day come from one global session order, aggregated per day; only the
rows of multi-day sessions are tagged with each range that keeps them and
ordered per (range, session). Tasks sharing a range share that work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.ids import is_click
from clicklens.functions.times import action_ms
from clicklens.operators.actions import category_events
from clicklens.operators.categories import _kind_counts, category_order
from clicklens.operators.ranking import top_n_per_group
from clicklens.operators.sessions import DEFAULT_BUCKET_SECONDS, dwell_times, next_actions, transitions
from clicklens.plans.conditions import range_days, task_days, task_hops


def _day(col: str = "date"):
    return F.col(col).try_cast("date")


def _task_ranges(parsed: DataFrame, days: DataFrame) -> DataFrame:
    return task_days(parsed, days)


def _task_range_map(tdays: DataFrame) -> DataFrame:
    return tdays.select("task_id", "range_id").distinct()


def _range_category_top(actions: DataFrame, parsed: DataFrame, n: int):
    daily = (_kind_counts(category_events(actions, keep=("date",)), "date", "category_id")
                        .withColumn("date", _day()))
    tdays = _task_ranges(parsed, daily.select("date").distinct())
    rdays = range_days(tdays)
    per_range = (daily.join(rdays, "date", "inner")
                 .groupBy("range_id", "category_id")
                 .agg(F.sum("click_count").cast("long").alias("click_count"),
                      F.sum("order_count").cast("long").alias("order_count"),
                      F.sum("pay_count").cast("long").alias("pay_count")))
    top = top_n_per_group(per_range, ["range_id"], category_order(), n)
    return top, tdays


def category_top10(actions: DataFrame, parsed: DataFrame, n: int = 10) -> DataFrame:
    """Per task: the ``n`` leading categories by clicks, orders, payments, then id."""
    top, tdays = _range_category_top(actions, parsed, n)
    return (_task_range_map(tdays).join(top, "range_id")
            .select("task_id", "category_id", "click_count", "order_count", "pay_count", "rank"))


def category_session_top10(actions: DataFrame, parsed: DataFrame, n_categories: int = 10,
                           n_sessions: int = 10) -> DataFrame:
    """Per task and leading category: the ``n_sessions`` sessions with most clicks on it.

    The ranges' days and leading categories are few and broadcast, and the
    sessions are dealt out before they are summed per range. So no task holds
    all clicks of a category, however many sessions clicked it.
    """
    top, tdays = _range_category_top(actions, parsed, n_categories)
    sums = ["range_id", "category_id", "session_id"]
    per_range = (actions.where(is_click("click_category_id"))
                 .groupBy("date", F.col("click_category_id").cast("string").alias("category_id"), "session_id")
                 .agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("date", _day())
                 .join(F.broadcast(range_days(tdays)), "date")
                 .join(F.broadcast(top.select("range_id", "category_id")), ["range_id", "category_id"], "left_semi")
                 .select(*sums, "n").repartition(*sums)
                 .groupBy(*sums).agg(F.sum("n").cast("long").alias("click_count")))
    ranked = top_n_per_group(per_range, ["range_id", "category_id"],
                             [F.col("click_count").desc(), F.col("session_id").asc()], n_sessions)
    return (_task_range_map(tdays).join(ranked, "range_id")
            .select("task_id", "category_id", "session_id", "click_count", "rank"))


def filtered_action_counts(actions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per task: the number of action rows its date range keeps (0 for an empty range)."""
    daily = actions.groupBy("date").agg(F.count(F.lit(1)).alias("n")).withColumn("date", _day())
    tdays = _task_ranges(parsed, daily.select("date"))
    per_task = tdays.join(daily, "date").groupBy("task_id").agg(F.sum("n").cast("long").alias("actions"))
    return (parsed.select("task_id").join(per_task, "task_id", "left")
            .select("task_id", F.coalesce("actions", F.lit(0)).cast("long").alias("actions")))


def _decimal_text(x):
    """A double as plain decimal text (no exponent): Spark's shortest form when it has no
    exponent, else its exact value to 20 places with trailing zeros removed."""
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", "")
    s = x.cast("string")
    return F.when(s.contains("E"), plain).otherwise(s)


def _multi_day_sessions(actions: DataFrame) -> DataFrame:
    """Sessions whose rows were filed on more than one day (crossing midnight, or filed late)."""
    per_day = actions.select("session_id", "date").distinct()
    return (per_day.groupBy("session_id").agg(F.count(F.lit(1)).alias("days"))
                       .where(F.col("days") > 1).select("session_id"))


def _range_keys(rdays: DataFrame) -> DataFrame:
    return rdays.select("range_id", F.date_format("date", "yyyy-MM-dd").alias("date"))


def _split_sessions(actions: DataFrame, rdays: DataFrame, bucket_seconds: int):
    """Session successors for every date range, without copying every row per range.

    A date range keeps all or none of the rows of a session filed on a single
    day, so for those sessions each range's successor pairs are the pairs of
    one global session order, kept by the pair's day; they are aggregated per
    day first and only the small aggregates meet the ranges. Only the rows of
    multi-day sessions are copied per overlapping range and ordered again.

    Returns ``(single, multi)``: global successor rows of single-day sessions
    (with ``date``), and the rows of multi-day sessions tagged with each
    ``range_id`` that keeps them.
    """
    rows = actions.select("session_id", "page_id", "action_time", "date")
    multi_ids = _multi_day_sessions(rows)
    keyed = _range_keys(rdays)
    single = (next_actions(rows, ["session_id"], bucket_seconds, carry="date")
              .where(F.col("next_ms").isNotNull())
              .join(multi_ids, "session_id", "left_anti"))
    multi = rows.join(multi_ids, "session_id", "left_semi").join(keyed, "date", "inner")
    return single, multi, keyed


def page_flow(actions: DataFrame, parsed: DataFrame,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per task: single-hop conversion of each hop of its path over the rows its range keeps."""
    daily_pages = (actions.groupBy("date", "page_id").agg(F.count(F.lit(1)).alias("n"))
                              .withColumn("date", _day()))
    tdays = _task_ranges(parsed, daily_pages.select("date").distinct())
    rdays = range_days(tdays)
    hops = _task_range_map(tdays).join(task_hops(parsed), "task_id")
    range_hops = hops.select("range_id", "from_page", "to_page").distinct()
    single, multi, keyed = _split_sessions(actions, rdays, bucket_seconds)
    single_counts = (single.groupBy("date", F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .join(keyed, "date", "inner")
                     .select("range_id", "from_page", "to_page", "n"))
    multi_counts = (transitions(multi, keys=["session_id", "range_id"], bucket_seconds=bucket_seconds)
                    .groupBy("range_id", "from_page", "to_page").agg(F.count(F.lit(1)).alias("n")))
    pairs = (single_counts.unionByName(multi_counts)
             .join(range_hops, ["range_id", "from_page", "to_page"], "left_semi")
             .groupBy("range_id", "from_page", "to_page").agg(F.sum("n").cast("long").alias("transitions")))
    visits = (daily_pages.join(rdays, "date")
              .groupBy("range_id", F.col("page_id").alias("from_page"))
              .agg(F.sum("n").cast("long").alias("visits")))
    rate = F.col("transitions") / F.col("visits")
    out = (hops.join(pairs, ["range_id", "from_page", "to_page"])
           .join(visits, ["range_id", "from_page"])
           .select("task_id", "from_page", "to_page", "transitions", "visits", rate.alias("rate"),
                   (rate * F.lit(100.0)).alias("rate_pct")))
    line = F.concat(F.col("from_page").cast("string"), F.lit("-"), F.col("to_page").cast("string"),
                    F.lit("="), _decimal_text(F.col("rate_pct")), F.lit("%"))
    return out.withColumn("line", line)


def page_dwell_by_task(actions: DataFrame, parsed: DataFrame,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per task and page: mean dwell (truncated ms) over the rows its range keeps."""
    days = actions.select("date").distinct().withColumn("date", _day())
    tdays = _task_ranges(parsed, days)
    single, multi, keyed = _split_sessions(actions, range_days(tdays), bucket_seconds)
    single_sums = (single.groupBy("date", "page_id")
                   .agg(F.sum(F.col("next_ms") - F.col("action_ms")).alias("s"), F.count(F.lit(1)).alias("n"))
                   .join(keyed, "date", "inner")
                   .select("range_id", "page_id", "s", "n"))
    multi_sums = (dwell_times(multi, keys=["session_id", "range_id"], bucket_seconds=bucket_seconds)
                  .groupBy("range_id", "page_id")
                  .agg(F.sum("dwell_ms").alias("s"), F.count(F.lit(1)).alias("n")))
    dwell = (single_sums.unionByName(multi_sums)
             .groupBy("range_id", "page_id")
             .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
             .select("range_id", "page_id", F.expr("s div n").alias("avg_dwell_ms")))
    out = _task_range_map(tdays).join(dwell, "range_id").select("task_id", "page_id", "avg_dwell_ms")
    return out.withColumn("line", F.concat(F.col("page_id").cast("string"), F.lit("="),
                                           F.col("avg_dwell_ms").cast("string")))


def _steps_passed(path, pages, start):
    """The step of ``path`` reached from ``start`` after ``pages`` in turn; each page serves one step."""
    return F.aggregate(pages, start, lambda step, page: F.when(F.get(path, step) == page, step + 1).otherwise(step))


def page_funnel(actions: DataFrame, parsed: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per task and step of its path: the sessions that visit the path's pages up to there in order.

    Other pages may lie between. A session is cut into time buckets. Each bucket
    says for every step where it leads to, and a session chains these answers, so
    no task holds all rows of a long session. Rows off the path are left out first.
    """
    days = actions.select("date").distinct().withColumn("date", _day())
    steps = parsed.select("task_id", F.posexplode("path").alias("at", "page_id"))
    wanted = (_task_ranges(parsed, days).select("task_id", "date")
              .join(steps.select("task_id", "page_id").distinct(), "task_id"))
    ms = action_ms(actions)
    visits = (actions.select("session_id", "page_id", _day().alias("date"), ms.alias("ms"))
              .join(wanted, ["date", "page_id"])
              .groupBy("task_id", "session_id", F.floor(F.col("ms") / (bucket_seconds * 1000)).alias("bucket"))
              .agg(F.array_sort(F.collect_list(F.struct("ms", "page_id"))).alias("visits")))
    answers = F.transform(F.sequence(F.lit(0), F.size("path")),
                          lambda start: _steps_passed(F.col("path"), F.col("visits.page_id"), start))
    reached = (visits.join(parsed.select("task_id", "path"), "task_id").select("task_id", "session_id", "bucket", answers.alias("leads"))
               .groupBy("task_id", "session_id").agg(F.array_sort(F.collect_list(F.struct("bucket", "leads"))).alias("buckets"))
               .select("task_id", F.aggregate("buckets", F.lit(0), lambda step, b: F.get(b.leads, step)).alias("reached"))
               .groupBy("task_id", "reached").agg(F.count(F.lit(1)).alias("n")))
    counts = (steps.join(reached, "task_id", "left").groupBy("task_id", "at", "page_id")
              .agg(F.coalesce(F.sum(F.when(F.col("reached") > F.col("at"), F.col("n"))), F.lit(0)).alias("sessions")))
    first = F.max(F.when(F.col("at") == 0, F.col("sessions"))).over(Window.partitionBy("task_id"))
    return counts.select("task_id", (F.col("at") + 1).alias("step"), "page_id", "sessions",
                         F.when(first > 0, F.col("sessions") / first).alias("share"))

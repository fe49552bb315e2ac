"""The blacklist feedback loop against a batch-by-batch brute force, in batch and as a stream."""

import collections
import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import ads, blacklist
from clicklens.streaming import blacklist as loop
from clicklens.streaming.source import read_ad_stream
from tests.fixtures import BLACKLIST_SCHEMA, T0

THRESHOLD = 5


def random_lines(seed=7, batches=12, per_batch=40):
    """Made-up clicks: few users and ads so that counts cross the threshold; some late events."""
    rng = random.Random(seed)
    out = []
    for b in range(batches):
        for _ in range(per_batch):
            user = rng.choice(["1", "2", "3", "4", "5", "6", "7"])
            ad = rng.choice(["1", "2"]) if user in ("1", "2") else rng.choice(["1", "2", "3", "4", "5"])
            late = rng.random() < 0.1
            event = T0 + b * 5000 + rng.randint(0, 4999) - (86_400_000 if late else 0)
            out.append((b, f"{event} north c1 {user} {ad}"))
    return out


def topic_rows(lines):
    rows = []
    for i, (b, line) in enumerate(lines):
        arrival = dt.datetime.fromtimestamp((T0 + b * 5000 + i % 4000) / 1000, dt.timezone.utc)
        rows.append((arrival, i % 3, i, line))
    return rows


def brute_force(lines, initial, threshold=THRESHOLD):
    """Admitted (kafka_offset) and bans, replaying one arrival batch at a time."""
    banned = {u: None for u in initial}
    counts = collections.Counter()
    admitted = []
    by_batch = collections.defaultdict(list)
    for i, (b, line) in enumerate(lines):
        by_batch[b].append((i, line))
    for b in sorted(by_batch):
        start = set(banned)
        for i, line in by_batch[b]:
            ms, _area, _city, user, ad = line.split(" ")[:5]
            if user in start:
                continue
            admitted.append(i)
            day = dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc).date()
            counts[(day, ad, user)] += 1
        for (day, ad, user), n in counts.items():
            if n >= threshold and user not in banned:
                banned[user] = T0 // 5000 + b
    return sorted(admitted), banned


def test_batch_replay_equals_brute_force(spark):
    lines = random_lines()
    initial = ["7"]
    raw = spark.createDataFrame(topic_rows(lines), schemas.ADS_LOG)
    init = spark.createDataFrame([(u,) for u in initial], BLACKLIST_SCHEMA)
    want_admitted, want_bans = brute_force(lines, initial)
    got = blacklist.enforce_blacklist(ads.ad_records(raw), init, THRESHOLD)
    assert sorted(r.kafka_offset for r in got.collect()) == want_admitted
    bans = {r.user_id: r.banned_batch for r in blacklist.ban_batches(ads.ad_records(raw), init, THRESHOLD).collect()}
    assert bans == {u: b for u, b in want_bans.items() if b is not None}


def write_topic_files(lines, folder, groups):
    """One Parquet file per group of arrival batches, written in arrival order."""
    rows = topic_rows(lines)
    for k, group in enumerate(groups):
        path = os.path.join(folder, f"batch-{k:03d}.parquet")
        if os.path.exists(path):
            continue
        part = [r for r, (b, _) in zip(rows, lines) if b in group]
        table = pa.table({
            "arrival_time": pa.array([r[0] for r in part], pa.timestamp("us", tz="UTC")),
            "kafka_partition": pa.array([r[1] for r in part], pa.int32()),
            "kafka_offset": pa.array([r[2] for r in part], pa.int64()),
            "line": pa.array([r[3] for r in part], pa.string()),
        })
        pq.write_table(table, path)
        # A file stream takes new files in modification-time order; files written
        # within the same instant would otherwise be taken in any order.
        os.utime(path, (1_700_000_000 + 10 * k, 1_700_000_000 + 10 * k))


@pytest.mark.parametrize("groups", [[range(0, 12)], [range(0, 3), range(3, 7), range(7, 12)]])
def test_stream_loop_with_restart_equals_brute_force(spark, tmp_path, groups):
    lines = random_lines(seed=11)
    initial = ["7"]
    want_admitted, want_bans = brute_force(lines, initial)
    topic = tmp_path / "topic"
    topic.mkdir()
    init_path = str(tmp_path / "initial")
    spark.createDataFrame([(u,) for u in initial], BLACKLIST_SCHEMA).write.parquet(init_path)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    # First run sees only the first group of files; the restart resumes from the checkpoint.
    for upto in (1, len(groups)):
        write_topic_files(lines, str(topic), groups[:upto])
        q = loop.run_blacklist_loop(read_ad_stream(spark, str(topic), max_files_per_trigger=1), state, ckpt,
                                    init_path, THRESHOLD, trigger={"availableNow": True}, totals=True)
        q.awaitTermination()
        assert q.exception() is None
    got = sorted(r.kafka_offset for r in loop.admitted_records(spark, state).collect())
    assert got == want_admitted
    bans = {r.user_id: r.banned_batch for r in loop.blacklist(spark, state, init_path).collect()}
    assert bans == want_bans
    records = ads.ad_records(spark.createDataFrame(topic_rows(lines), schemas.ADS_LOG))
    want_totals = ads.ad_geo_daily_clicks(records.where(F.col("kafka_offset").isin(want_admitted)))
    assert sorted(map(tuple, loop.admitted_totals(spark, state).collect())) == sorted(map(tuple, want_totals.collect()))


def test_manual_unban_is_undone_only_by_a_later_over_limit_click(spark, tmp_path):
    # User 9 makes 3 clicks on ad 1 in batch 0 (threshold 3), is unbanned by an
    # operator, then clicks ad 2 in batch 1 (no ban) and ad 1 in batch 2 (re-ban).
    lines = [(0, f"{T0 + 100} north c1 9 1"), (0, f"{T0 + 200} north c1 9 1"), (0, f"{T0 + 300} north c1 9 1"),
             (1, f"{T0 + 5100} north c1 9 2"), (2, f"{T0 + 10100} north c1 9 1"),
             (3, f"{T0 + 15100} north c1 9 3")]
    topic = tmp_path / "topic"
    topic.mkdir()
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "checkpoint")

    def run(groups):
        write_topic_files(lines, str(topic), groups)
        q = loop.run_blacklist_loop(read_ad_stream(spark, str(topic), max_files_per_trigger=1), state, ckpt,
                                    None, 3, trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None

    run([range(0, 1)])
    assert [r.user_id for r in loop.blacklist(spark, state).collect()] == ["9"]
    loop.unban_users(spark, state, spark.createDataFrame([("9",)], BLACKLIST_SCHEMA))
    assert loop.blacklist(spark, state).count() == 0
    run([range(0, 1), range(1, 2)])
    assert loop.blacklist(spark, state).count() == 0
    run([range(0, 1), range(1, 2), range(2, 3), range(3, 4)])
    bans = loop.blacklist(spark, state).collect()
    assert [(r.user_id, r.banned_batch - T0 // 5000) for r in bans] == [("9", 2)]
    admitted = sorted(r.ad_id for r in loop.admitted_records(spark, state).collect())
    assert admitted == ["1", "1", "1", "1", "2"]
    counts = {(r.ad_id, r.clicks) for r in loop.admitted_counts(spark, state).collect()}
    assert counts == {("1", 4), ("2", 1)}


def test_retried_micro_batch_writes_the_same_state(spark, tmp_path):
    lines = random_lines(seed=3, batches=4)
    raw = spark.createDataFrame(topic_rows(lines), schemas.ADS_LOG)
    recs = ads.ad_records(raw).persist()
    state = str(tmp_path / "state")
    loop.process_batch(recs, 0, state, None, THRESHOLD)
    first = sorted(map(tuple, loop.admitted_counts(spark, state).collect()))
    loop.process_batch(recs, 0, state, None, THRESHOLD)
    assert sorted(map(tuple, loop.admitted_counts(spark, state).collect())) == first
    assert loop.admitted_records(spark, state).count() == len(brute_force(lines, [])[0])
    bans = loop.blacklist(spark, state).where(F.col("banned_batch").isNotNull()).count()
    assert bans == len([b for b in brute_force(lines, [])[1].values() if b is not None])

"""Small hand-made inputs. All rows are made up for the tests."""

from pyspark.sql import types as T

from clicklens import schemas


def actions_row(seq, session, time, page, click=-1, order=None, pay=None, date=None, user=1, city=1):
    return (date or time[:10], user, session, page, time, None, click, click if click != -1 else -1,
            order, None, pay, None, city)


# The hand fixture: tied times, repeated ids, a trailing comma, a click that
# outranks an order list, a detour off the path and a session crossing midnight.
ACTION_ROWS = [
    actions_row(1, "a-1", "2019-01-01 10:00:00", 1, click=1),
    actions_row(2, "a-1", "2019-01-01 10:00:10", 2, click=1),
    actions_row(3, "a-1", "2019-01-01 10:00:10", 3, order="1,2,2"),
    actions_row(4, "a-1", "2019-01-01 10:00:41", 1, pay="2,"),
    actions_row(5, "a-2", "2019-01-01 11:00:00", 1, click=2, order="3"),
    actions_row(6, "a-2", "2019-01-01 11:00:05", 9),
    actions_row(7, "a-2", "2019-01-01 11:00:12", 2, click=2),
    actions_row(8, "b-1", "2019-01-01 23:59:59", 1, order="4"),
    actions_row(9, "b-1", "2019-01-02 00:00:01", 2, pay="4"),
]

T0 = 1546300800000  # 2019-01-01 00:00:00 UTC in epoch ms

# (batch, line): one arrival batch per 5 seconds.
AD_LINES = [
    (0, f"{T0 + 1000} north c1 1 1"),
    (0, f"{T0 + 2000} north c1 1 1"),
    (0, f"{T0 + 3000} north c2 2 1"),
    (1, f"{T0 + 9000} north c1 1 1"),
    (1, f"{T0 + 10000} north c1 1 1"),
    (1, f"{T0 + 11000} north c2 2 2"),
    (2, f"{T0 + 12000} south c3 1 2"),
    (2, f"{T0 + 13000} north c2 2 3"),
    (2, f"{T0 + 14000} north c2 2 4"),
]


def actions_df(spark, rows=None):
    return spark.createDataFrame(rows or ACTION_ROWS, schemas.USER_VISIT_ACTION)


def ads_rows(lines, partition=0, start_offset=0):
    """Topic rows: arrival inside each line's batch, offsets rising with arrival."""
    import datetime as dt
    out = []
    for i, (batch, line) in enumerate(lines):
        arrival = dt.datetime.fromtimestamp((T0 + batch * 5000 + 100 + i) / 1000, dt.timezone.utc)
        out.append((arrival, partition, start_offset + i, line))
    return out


def ads_df(spark, lines=None):
    return spark.createDataFrame(ads_rows(lines or AD_LINES), schemas.ADS_LOG)


BLACKLIST_SCHEMA = T.StructType([T.StructField("user_id", T.StringType())])

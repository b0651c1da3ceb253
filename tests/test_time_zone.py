"""Staged timestamps and calendar parts do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tunestar.functions.time import bucket_start, epoch_ms_to_timestamp, hour_start, timestamp_to_epoch_ms
from tunestar.sources.staging import stage_events


def test_hours_follow_utc_through_summer_time_of_the_session(spark):
    # Made-up instants around the change to summer time in California, and one before 1970.
    epoch = dt.datetime(1970, 1, 1)
    times = [dt.datetime(2024, 3, 10, h, 59, 59, 999000) for h in range(24)] + [dt.datetime(2024, 7, 1, 5, 30, 1), dt.datetime(1969, 12, 31, 23, 30, 0, 1000)]
    rows = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    ms = timestamp_to_epoch_ms(F.col("ts"))
    got = rows.select("ts", ms.alias("ms"), epoch_ms_to_timestamp(ms).alias("back"), hour_start(F.col("ts")).alias("hour"), bucket_start(F.col("ts"), 600).alias("bucket"))
    for r in got.collect():
        assert r.ms == (r.ts - epoch) // dt.timedelta(milliseconds=1) and r.back == r.ts
        assert r.hour == r.ts.replace(minute=0, second=0, microsecond=0)
        assert r.bucket == r.hour + dt.timedelta(minutes=r.ts.minute // 10 * 10)

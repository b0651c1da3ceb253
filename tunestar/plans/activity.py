"""Listening activity reports over the staged log.

Every report reads the raw log, stages it and aggregates. Reports that count
records first drop identical repeated records (a DISTINCT over the 18 staged
columns); reports built only from distinct counts skip that shuffle, because
repeats cannot change a distinct count. Aggregations run with partial
(map-side) aggregation, so a heavy account or a busy day is pre-combined in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.text import WHITESPACE
from tunestar.functions.time import (
    epoch_ms_to_timestamp,
    hour_start,
    iso_week_start,
    timestamp_to_epoch_ms,
    utc_date,
    weekday_sunday_zero,
)
from tunestar.operators.sequence import BUCKET_SECONDS, with_previous, with_time_bucket
from tunestar.plans.snapshot import distinct_events, staged_events
from tunestar.sources.inputs import staged_events_with_raw_page
from tunestar.sources.staging import STAGING_CTES_SQL
from tunestar.spec import PLAY_PAGE


# Page text (as logged, before staging cuts it) of a confirmed cancellation.
CANCEL_CONFIRMED = "Cancel Confirmed"


def is_play() -> F.Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def distinct_records(events: DataFrame) -> DataFrame:
    """Staged records with identical repeats removed."""
    return events.distinct()


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and anonymous plays per calendar day (UTC)."""
    ev = distinct_events(spark, data_dir, "page", "ts", "user_id")
    return (
        ev.where(is_play() & F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("play_date"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("user_id").alias("listeners"),
            _count_if(F.col("user_id").isNull()).alias("anonymous_plays"),
        )
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day, and those seen on the paid and the free level."""
    ev = staged_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return ev.groupBy(utc_date(F.col("ts")).alias("activity_date")).agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
        F.countDistinct(F.when(F.col("level") == "free", F.col("user_id"))).alias("free_users"),
    )


def weekday_hour_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per (weekday, hour): the weekly activity heat map."""
    ev = distinct_events(spark, data_dir)
    return (
        ev.where(is_play() & F.col("ts").isNotNull())
        .groupBy(weekday_sunday_zero(F.col("ts")).alias("weekday"), F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_by_level_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per day and subscription level at play time."""
    ev = distinct_events(spark, data_dir)
    return (
        ev.where(is_play() & F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("play_date"), "level")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def page_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records and users per (day, page), all pages included."""
    ev = distinct_events(spark, data_dir)
    return (
        ev.where(F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("activity_date"), "page")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("user_id").alias("users"))
    )


def listening_seconds_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, seconds listened and distinct (song, artist) pairs per user."""
    ev = distinct_events(spark, data_dir)
    return (
        ev.where(is_play() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
            F.countDistinct("song", "artist").alias("distinct_songs"),
        )
    )


def first_last_play_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first and last play and the song played at those instants.

    Songs are first reduced per (user, instant), taking the smallest non-NULL
    song, so the per-user step compares one song per instant.
    """
    ev = staged_events(spark, data_dir).where(is_play() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    per_instant = ev.groupBy("user_id", "ts").agg(F.min("song").alias("song"))
    return per_instant.groupBy("user_id").agg(
        F.min(F.struct("ts", "song")).alias("_first"), F.max(F.struct("ts", "song")).alias("_last")
    ).select(
        "user_id",
        F.col("_first.ts").alias("first_play"),
        F.col("_last.ts").alias("last_play"),
        F.col("_first.song").alias("first_song"),
        F.col("_last.song").alias("last_song"),
    )


def rolling_7day_active_users(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Distinct users active in the `days` days ending on each date, every date of the span.

    Each distinct (user, date) is spread over the dates whose window holds it;
    the date spine of the span is one row per day and is generated by Spark.
    """
    ev = staged_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    user_days = ev.select("user_id", utc_date(F.col("ts")).alias("d")).distinct()
    spread = user_days.select(
        "user_id", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("as_of_date")
    )
    counts = spread.groupBy("as_of_date").agg(F.countDistinct("user_id").alias("users"))
    span = user_days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    spine = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("as_of_date"))
    return spine.join(counts, "as_of_date", "left").select(
        "as_of_date", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def retention_by_registration_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per ISO week for each registration-month cohort, with the cohort's size.

    Users whose registration is missing or lies beyond every timestamp belong to no cohort.
    """
    ev = staged_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    cohorts = (
        ev.groupBy("user_id")
        .agg(F.min("registration").alias("reg"))
        .select("user_id", F.date_format(epoch_ms_to_timestamp(F.col("reg")), "yyyy-MM").alias("cohort"))
        .where(F.col("cohort").isNotNull())
    )
    weeks = ev.select("user_id", iso_week_start(utc_date(F.col("ts"))).alias("week_start")).distinct()
    active = weeks.join(cohorts, "user_id")
    sizes = cohorts.join(weeks.select("user_id").distinct(), "user_id").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    per_week = active.groupBy("cohort", "week_start").agg(F.count(F.lit(1)).alias("users"))
    return per_week.join(sizes, "cohort").select("cohort", "week_start", "users", "cohort_size")


def weeks_since_registration_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registration cohort active in week 0, 1, 2, ... after each user's own registration.

    Only weeks that the log covers from start to end are counted for a user.
    """
    week_ms = 7 * 86_400_000
    ev = staged_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "registration", timestamp_to_epoch_ms(F.col("ts")).alias("ms")
    )
    begin, end = ev.agg(F.min("ms"), F.max("ms")).first()
    reg = F.col("reg")
    users = (
        ev.groupBy("user_id").agg(F.min("registration").alias("reg")).where(reg.isNotNull())
        .select(
            "user_id", "reg", F.date_format(epoch_ms_to_timestamp(reg), "yyyy-MM").alias("cohort"),
            F.greatest(F.lit(0), F.ceil((F.lit(begin) - reg) / week_ms)).cast("int").alias("first_week"),
            (F.floor((F.lit(end) - reg) / week_ms) - 1).cast("int").alias("last_week"),
        )
        .where(F.col("first_week") <= F.col("last_week"))
    )
    observed = (
        users.groupBy("cohort", "first_week", "last_week").agg(F.count(F.lit(1)).alias("n"))
        .select("cohort", "n", F.explode(F.sequence("first_week", "last_week")).alias("week_no"))
        .groupBy("cohort", "week_no").agg(F.sum("n").alias("observed_users"))
    )
    active = (
        ev.join(users, "user_id")
        .withColumn("week_no", F.floor((F.col("ms") - reg) / week_ms).cast("int"))
        .where(F.col("week_no").between(F.col("first_week"), F.col("last_week")))
        .select("user_id", "cohort", "week_no").distinct()
        .groupBy("cohort", "week_no").agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(observed, ["cohort", "week_no"]).select(
        "cohort", "week_no", "observed_users", "active_users",
        (F.col("active_users") / F.col("observed_users")).alias("share"),
    )


def plays_by_client_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, plays, listeners and share of failed requests per client platform and app version.

    Of 'App/5.12 (Android 14; Pixel)', the version is '5.12' and the platform 'Android 14'.
    """
    version = F.regexp_extract("user_agent", r"/(\S*)", 1)
    platform = F.btrim(F.regexp_extract("user_agent", r"\(([^;)]*)", 1), F.lit(WHITESPACE))
    return (
        distinct_events(spark, data_dir)
        .groupBy(F.nullif(platform, F.lit("")).alias("platform"), F.nullif(version, F.lit("")).alias("app_version"))
        .agg(
            F.count(F.lit(1)).alias("records"), _count_if(is_play()).alias("plays"),
            F.countDistinct(F.when(is_play(), F.col("user_id"))).alias("listeners"),
            (_count_if(F.col("status") == 404) / F.count(F.lit(1))).alias("failed_share"),
        )
    )


def upgrade_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose level went from free to paid, with the first free record and the first upgrade."""
    ev = distinct_events(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("level").isNotNull() & F.col("ts").isNotNull()
    )
    seq = with_previous(
        ev.select("user_id", "ts", "item_in_session", "level"),
        key="user_id", ts="ts", values=["level"], tiebreak=["item_in_session", "level"],
    )
    upgrades = (
        seq.where((F.col("level") == "paid") & (F.col("prev_level") == "free"))
        .groupBy("user_id")
        .agg(F.min("ts").alias("upgraded_at"))
    )
    first_free = ev.where(F.col("level") == "free").groupBy("user_id").agg(F.min("ts").alias("first_free"))
    return upgrades.join(first_free, "user_id").select(
        "user_id",
        "first_free",
        "upgraded_at",
        (
            (timestamp_to_epoch_ms(F.col("upgraded_at")) - timestamp_to_epoch_ms(F.col("first_free"))) / F.lit(3600000.0)
        ).alias("hours_to_upgrade"),
    )


def heavy_listener_hours(spark: SparkSession, data_dir: str, threshold: int = 40) -> DataFrame:
    """User-hours with more than `threshold` plays, a sign of shared or automated accounts."""
    ev = distinct_events(spark, data_dir)
    return (
        ev.where(is_play() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") > threshold)
    )


def error_rate_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records, 404 responses and their share per client description."""
    ev = distinct_events(spark, data_dir)
    return (
        ev.groupBy("user_agent")
        .agg(F.count(F.lit(1)).alias("records"), _count_if(F.col("status") == 404).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("records"))
    )


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who confirmed a cancellation, their level then, plays before it and active days.

    The staged page is cut to 10 bytes ('Cancel Con'), so the confirmation is
    recognised by the page text as logged.
    """
    ev = distinct_records(staged_events_with_raw_page(spark, data_dir)).where(F.col("user_id").isNotNull())
    cancels = (
        ev.where((F.col("raw_page") == CANCEL_CONFIRMED) & F.col("ts").isNotNull())
        .groupBy("user_id", "ts")
        .agg(F.min("level").alias("level"))
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "level")).alias("_c"))
        .select("user_id", F.col("_c.ts").alias("cancelled_at"), F.col("_c.level").alias("level"))
    )
    mine = ev.join(cancels.select("user_id", "cancelled_at"), "user_id")
    stats = mine.groupBy("user_id").agg(
        _count_if(is_play() & (F.col("ts") < F.col("cancelled_at"))).alias("plays_before"),
        F.countDistinct(utc_date(F.col("ts"))).alias("active_days"),
    )
    return cancels.join(stats, "user_id").select("user_id", "cancelled_at", "level", "plays_before", "active_days")


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose records disagree on first name, last name, gender or level."""
    ev = staged_events(spark, data_dir).where(F.col("user_id").isNotNull())
    counts = ev.groupBy("user_id").agg(
        F.countDistinct("first_name").alias("first_names"),
        F.countDistinct("last_name").alias("last_names"),
        F.countDistinct("gender").alias("genders"),
        F.countDistinct("level").alias("levels"),
    )
    return counts.where(
        (F.col("first_names") > 1) | (F.col("last_names") > 1) | (F.col("genders") > 1) | (F.col("levels") > 1)
    )


def sessionize_by_inactivity(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt per user from gaps of inactivity longer than `gap_minutes`."""
    ev = distinct_events(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    return sessions_by_gap(ev, gap_minutes)


def sessions_by_gap(
    records: DataFrame, gap_minutes: int = 30, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """(user_id, session_no, started, ended, records, plays) of gap-based sessions.

    A record more than `gap_minutes` after the user's previous record starts a
    session. Each user's timeline is cut into buckets of `bucket_seconds` so
    that no task holds one user's whole history:

    1. inside a (user, bucket) a window finds the starts that the bucket's
       own records reveal and numbers the bucket's segments between them;
    2. segments are reduced to one row each (first and last instant, counts);
    3. a per-user window over bucket summaries, one row per active bucket,
       decides whether each bucket's first record starts a session (by the gap
       to the previous bucket's last record) and how many sessions began in
       earlier buckets;
    4. segments take their global session number and merge into sessions.
    """
    gap_ms = gap_minutes * 60 * 1000
    ms = timestamp_to_epoch_ms(F.col("ts"))
    rows = with_time_bucket(
        records.select("user_id", "ts", ms.alias("ms"), is_play().alias("is_play")),
        "ts", bucket_seconds,
    ).withColumnRenamed("_bucket", "bucket")
    local = Window.partitionBy("user_id", "bucket").orderBy("ms")
    gap_start = (F.col("ms") - F.lag("ms").over(local)) > gap_ms
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_start", F.coalesce(gap_start, F.lit(False)).cast("int"))
    rows = rows.withColumn("segment", F.sum("_start").over(upto))
    segments = rows.groupBy("user_id", "bucket", "segment").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"), F.count(F.lit(1)).alias("records"), _count_if(F.col("is_play")).alias("plays"),
    )
    buckets = segments.groupBy("user_id", "bucket").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.max("segment").alias("inner")
    )
    per_user = Window.partitionBy("user_id").orderBy("bucket")
    gap_before = F.col("first_ms") - F.lag("last_ms").over(per_user)
    buckets = buckets.withColumn("opens", F.when(gap_before.isNull() | (gap_before > gap_ms), 1).otherwise(0))
    earlier = per_user.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "user_id", "bucket", "opens",
        F.coalesce(F.sum(F.col("opens") + F.col("inner")).over(earlier), F.lit(0)).alias("earlier"),
    )
    numbered = segments.join(buckets, ["user_id", "bucket"]).withColumn(
        "session_no", (F.col("earlier") + F.col("opens") + F.col("segment")).cast("int")
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("records").alias("records"), F.sum("plays").alias("plays"),
    )


_EV = "WITH " + STAGING_CTES_SQL + """,
records AS (SELECT DISTINCT * EXCLUDE (file_name, raw_page) FROM staging_events)
"""

# Active share of each cohort by week since registration, trying every week of twenty years, in DuckDB SQL.
WEEKS_SINCE_REGISTRATION_RETENTION_SQL = _EV + """,
e AS (SELECT user_id, registration, epoch_ms(ts) AS ms FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
span AS (SELECT min(ms) AS begin_ms, max(ms) AS end_ms FROM e),
u AS (SELECT user_id, min(registration) AS reg FROM e GROUP BY 1 HAVING min(registration) IS NOT NULL),
w AS (SELECT *, reg + week_no * 604800000 AS a, reg + (week_no + 1) * 604800000 AS b
      FROM (SELECT *, unnest(range(0, 1040)) AS week_no FROM u)),
o AS (SELECT w.* FROM w, span WHERE a >= begin_ms AND b <= end_ms),
t AS (SELECT DISTINCT o.user_id, o.week_no FROM o JOIN e ON e.user_id = o.user_id AND e.ms >= o.a AND e.ms < o.b)
SELECT strftime(epoch_ms(reg), '%Y-%m') AS cohort, CAST(o.week_no AS INTEGER) AS week_no, count(*) AS observed_users,
       count(t.user_id) AS active_users, count(t.user_id) / count(*) AS share
FROM o LEFT JOIN t ON t.user_id = o.user_id AND t.week_no = o.week_no GROUP BY 1, 2 HAVING count(t.user_id) > 0"""

# Records, plays, listeners and failed share per platform and app version, in DuckDB SQL.
PLAYS_BY_CLIENT_PLATFORM_SQL = _EV + """
SELECT nullif(regexp_replace(regexp_extract(user_agent, '\\(([^;)]*)', 1), '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g'), '') AS platform,
       nullif(regexp_extract(user_agent, '/([^ \\t\\n\\v\\f\\r]*)', 1), '') AS app_version,
       count(*) AS records, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT user_id) FILTER (WHERE page = 'NextSong') AS listeners,
       count(*) FILTER (WHERE status = 404) / count(*) AS failed_share
FROM records GROUP BY 1, 2"""

# Plays, listeners and anonymous plays per day, in DuckDB SQL.
DAILY_PLAYS_SQL = _EV + """
SELECT CAST(ts AS DATE) AS play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_plays
FROM records WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1"""

# Active, paid and free users per day, in DuckDB SQL.
DAILY_ACTIVE_USERS_SQL = _EV + """
SELECT CAST(ts AS DATE) AS activity_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'free') AS free_users
FROM records WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

# Plays and listeners per weekday and hour, in DuckDB SQL.
WEEKDAY_HOUR_PLAYS_SQL = _EV + """
SELECT CAST(dayofweek(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM records WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

# Plays per day and level, in DuckDB SQL.
PLAYS_BY_LEVEL_PER_DAY_SQL = _EV + """
SELECT CAST(ts AS DATE) AS play_date, level, count(*) AS plays
FROM records WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

# Records and users per day and page, in DuckDB SQL.
PAGE_COUNTS_PER_DAY_SQL = _EV + """
SELECT CAST(ts AS DATE) AS activity_date, page, count(*) AS records, count(DISTINCT user_id) AS users
FROM records WHERE ts IS NOT NULL GROUP BY 1, 2"""

# Plays, seconds and distinct songs per user, in DuckDB SQL.
LISTENING_SECONDS_PER_USER_SQL = _EV + """
SELECT user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS seconds,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs
FROM records WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1"""

# First and last play per user with the song then, in DuckDB SQL.
FIRST_LAST_PLAY_PER_USER_SQL = _EV + """,
p AS (SELECT user_id, ts, song FROM records WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT user_id, min(ts) AS first_play, max(ts) AS last_play FROM p GROUP BY 1)
SELECT b.user_id, first_play, last_play,
  (SELECT min(song) FROM p WHERE p.user_id = b.user_id AND p.ts = b.first_play) AS first_song,
  (SELECT min(song) FROM p WHERE p.user_id = b.user_id AND p.ts = b.last_play) AS last_song
FROM b"""

# Distinct users over the seven days ending on each date, in DuckDB SQL.
ROLLING_7DAY_ACTIVE_USERS_SQL = _EV + """,
ud AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS d FROM records WHERE user_id IS NOT NULL AND ts IS NOT NULL),
spine AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS as_of_date FROM ud)
SELECT as_of_date, (SELECT count(DISTINCT user_id) FROM ud WHERE d BETWEEN as_of_date - 6 AND as_of_date) AS users
FROM spine"""

# Weekly active users per registration-month cohort, in DuckDB SQL.
RETENTION_BY_REGISTRATION_MONTH_SQL = _EV + """,
r AS (SELECT * FROM records WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, strftime(epoch_ms(min(registration)), '%Y-%m') AS cohort FROM r GROUP BY 1
      HAVING min(registration) IS NOT NULL),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week_start FROM r),
s AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, w.week_start, count(DISTINCT w.user_id) AS users, any_value(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY 1, 2"""

# Free-to-paid upgrades per user, in DuckDB SQL.
UPGRADE_CONVERSION_SQL = _EV + """,
r AS (SELECT user_id, ts, item_in_session, level FROM records
      WHERE user_id IS NOT NULL AND level IS NOT NULL AND ts IS NOT NULL),
q AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, item_in_session NULLS FIRST, level) AS prev FROM r),
u AS (SELECT user_id, min(ts) AS upgraded_at FROM q WHERE level = 'paid' AND prev = 'free' GROUP BY 1),
f AS (SELECT user_id, min(ts) AS first_free FROM r WHERE level = 'free' GROUP BY 1)
SELECT u.user_id, first_free, upgraded_at,
       (epoch_ms(upgraded_at) - epoch_ms(first_free)) / 3600000.0 AS hours_to_upgrade
FROM u JOIN f USING (user_id)"""

# User-hours with more than 40 plays, in DuckDB SQL.
HEAVY_LISTENER_HOURS_SQL = _EV + """
SELECT user_id, date_trunc('hour', ts) AS hour_start, count(*) AS plays
FROM records WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 40"""

# Records, 404 errors and error share per user agent, in DuckDB SQL.
ERROR_RATE_BY_USER_AGENT_SQL = _EV + """
SELECT user_agent, count(*) AS records, count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate
FROM records GROUP BY 1"""

# Users who confirmed a cancellation (page text as logged), with their activity, in DuckDB SQL.
CHURNED_USERS_SQL = _EV + """,
r AS (SELECT DISTINCT * EXCLUDE (file_name) FROM staging_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(ts) AS cancelled_at FROM r WHERE raw_page = 'Cancel Confirmed' AND ts IS NOT NULL GROUP BY 1)
SELECT c.user_id, c.cancelled_at,
  (SELECT min(level) FROM r WHERE r.user_id = c.user_id AND r.raw_page = 'Cancel Confirmed' AND r.ts = c.cancelled_at) AS level,
  (SELECT count(*) FROM r WHERE r.user_id = c.user_id AND r.page = 'NextSong' AND r.ts < c.cancelled_at) AS plays_before,
  (SELECT count(DISTINCT CAST(ts AS DATE)) FROM r WHERE r.user_id = c.user_id) AS active_days
FROM c"""

# Users whose records disagree on an attribute, in DuckDB SQL.
USER_ATTRIBUTE_CONFLICTS_SQL = _EV + """
SELECT user_id, count(DISTINCT first_name) AS first_names, count(DISTINCT last_name) AS last_names,
       count(DISTINCT gender) AS genders, count(DISTINCT level) AS levels
FROM records WHERE user_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT first_name) > 1 OR count(DISTINCT last_name) > 1 OR count(DISTINCT gender) > 1
    OR count(DISTINCT level) > 1"""

# Inactivity-gap sessions (30 minutes) per user, in DuckDB SQL.
SESSIONIZE_BY_INACTIVITY_SQL = _EV + """,
r AS (SELECT user_id, ts, page = 'NextSong' AS is_play FROM records WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_ms(ts) - epoch_ms(lag(ts) OVER w) > 1800000
                     THEN 1 ELSE 0 END AS is_start
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, is_start DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS started, max(ts) AS ended,
       count(*) AS records, count(*) FILTER (WHERE is_play) AS plays
FROM n GROUP BY 1, 2"""

"""Each query with DuckDB SQL of its own is compared with it on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck_with_star
from tunestar.plans import activity, catalog, etl, questions, sessions, wide

CASES = [
    (questions.top_songs, questions.TOP_SONGS_SQL),
    (questions.peak_hours, questions.PEAK_HOURS_SQL),
    (questions.top_artists, questions.TOP_ARTISTS_SQL),
    (questions.top_listeners_in_hour, questions.TOP_LISTENERS_IN_HOUR_SQL),
    (questions.top_songs_by_song_id, questions.TOP_SONGS_BY_SONG_ID_SQL),
    (questions.analytic_questions_report, questions.ANALYTIC_QUESTIONS_REPORT_SQL),
    (questions.top_artists_unique_keys, questions.TOP_ARTISTS_UNIQUE_KEYS_SQL),
    (questions.top_listeners_by_user_id, questions.TOP_LISTENERS_BY_USER_ID_SQL),
    (activity.daily_plays, activity.DAILY_PLAYS_SQL),
    (activity.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    (activity.weekday_hour_plays, activity.WEEKDAY_HOUR_PLAYS_SQL),
    (activity.plays_by_level_per_day, activity.PLAYS_BY_LEVEL_PER_DAY_SQL),
    (activity.page_counts_per_day, activity.PAGE_COUNTS_PER_DAY_SQL),
    (activity.listening_seconds_per_user, activity.LISTENING_SECONDS_PER_USER_SQL),
    (activity.first_last_play_per_user, activity.FIRST_LAST_PLAY_PER_USER_SQL),
    (activity.rolling_7day_active_users, activity.ROLLING_7DAY_ACTIVE_USERS_SQL),
    (activity.retention_by_registration_month, activity.RETENTION_BY_REGISTRATION_MONTH_SQL),
    (activity.upgrade_conversion, activity.UPGRADE_CONVERSION_SQL),
    (activity.heavy_listener_hours, activity.HEAVY_LISTENER_HOURS_SQL),
    (activity.error_rate_by_user_agent, activity.ERROR_RATE_BY_USER_AGENT_SQL),
    (activity.churned_users, activity.CHURNED_USERS_SQL),
    (activity.user_attribute_conflicts, activity.USER_ATTRIBUTE_CONFLICTS_SQL),
    (activity.sessionize_by_inactivity, activity.SESSIONIZE_BY_INACTIVITY_SQL),
    (catalog.artist_attribute_conflicts, catalog.ARTIST_ATTRIBUTE_CONFLICTS_SQL),
    (catalog.catalog_title_collisions, catalog.CATALOG_TITLE_COLLISIONS_SQL),
    (catalog.unmatched_plays_report, catalog.UNMATCHED_PLAYS_REPORT_SQL),
    (catalog.relaxed_song_lookup, catalog.RELAXED_SONG_LOOKUP_SQL),
    (catalog.length_duration_mismatch, catalog.LENGTH_DURATION_MISMATCH_SQL),
    (catalog.songs_never_played, catalog.SONGS_NEVER_PLAYED_SQL),
    (catalog.plays_per_release_decade, catalog.PLAYS_PER_RELEASE_DECADE_SQL),
    (catalog.plays_by_artist_geo_cell, catalog.PLAYS_BY_ARTIST_GEO_CELL_SQL),
    (catalog.duplicate_log_records, catalog.DUPLICATE_LOG_RECORDS_SQL),
    (catalog.late_log_records, catalog.LATE_LOG_RECORDS_SQL),
    (activity.weeks_since_registration_retention, activity.WEEKS_SINCE_REGISTRATION_RETENTION_SQL),
    (activity.plays_by_client_platform, activity.PLAYS_BY_CLIENT_PLATFORM_SQL),
    (etl.dimension_rejects, etl.DIMENSION_REJECTS_SQL),
    (wide.flat_songplays, wide.FLAT_SONGPLAYS_SQL),
    (wide.listening_cube, wide.LISTENING_CUBE_SQL),
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (sessions.session_length_percentiles, sessions.SESSION_LENGTH_PERCENTILES_SQL),
    (sessions.next_song_transitions, sessions.NEXT_SONG_TRANSITIONS_SQL),
    (sessions.song_pairs_in_sessions, sessions.SONG_PAIRS_IN_SESSIONS_SQL),
    (sessions.top_songs_per_day, sessions.TOP_SONGS_PER_DAY_SQL),
    (sessions.top_artists_per_month, sessions.TOP_ARTISTS_PER_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same(query(spark, data_dir), duck_with_star(spark, data_dir), sql)

"""Table specifications of the listening warehouse.

A spec is the single description of a table: its Spark schema, the byte width
of every text column, the columns that must not be null and its declared key.
Loaders, writers and checks all read the same spec, so a width or a required
column is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    widths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def refused_schema(self) -> T.StructType:
        """Rows refused for a NULL required column: without a key that the load itself gives out, and with `failed`."""
        given = [f for f in self.schema.fields if f.name != self.key or f.name in self.required]
        return T.StructType([*given, T.StructField("failed", T.ArrayType(T.StringType()))])

    def text_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

# Staging table of the activity log: 18 columns in load order, with the text
# widths in UTF-8 bytes that the warehouse declares for them.
STAGING_EVENTS = TableSpec(
    "staging_events",
    _schema(
        ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("item_in_session", I),
        ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", L), ("session_id", I), ("song", S), ("status", I),
        ("ts", TS), ("user_agent", S), ("user_id", I),
    ),
    widths={
        "artist": 250, "auth": 12, "first_name": 50, "gender": 1, "last_name": 50, "level": 4,
        "location": 250, "method": 5, "page": 10, "song": 250, "user_agent": 500,
    },
)

# Staging table of the song catalog: ten columns, named as the catalog keys.
STAGING_SONGS = TableSpec(
    "staging_songs",
    _schema(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
        ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
        ("duration", D), ("year", I),
    ),
    widths={"artist_id": 20, "artist_location": 250, "artist_name": 250, "song_id": 20, "title": 250},
)

FACT_SONGPLAYS = TableSpec(
    "fact_songplays",
    _schema(
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ),
    widths={"level": 4, "song_id": 20, "artist_id": 20, "location": 250, "user_agent": 500},
    required=("start_time", "user_id", "song_id", "artist_id"),
    key="songplay_id",
)

DIM_USERS = TableSpec(
    "dim_users",
    _schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    widths={"first_name": 50, "last_name": 50, "gender": 1, "level": 4},
    required=("user_id", "first_name"),
    key="user_id",
)

DIM_SONGS = TableSpec(
    "dim_songs",
    _schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    widths={"song_id": 20, "title": 250, "artist_id": 20},
    required=("song_id", "title", "artist_id"),
    key="song_id",
)

DIM_ARTISTS = TableSpec(
    "dim_artists",
    _schema(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    widths={"artist_id": 20, "name": 250, "location": 250},
    required=("artist_id", "name"),
    key="artist_id",
)

DIM_TIME = TableSpec(
    "dim_time",
    _schema(
        ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
        ("weekday", I),
    ),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key="start_time",
)

# The seven warehouse tables in load order: two staging tables, then the star.
WAREHOUSE_TABLES = (
    STAGING_EVENTS, STAGING_SONGS, FACT_SONGPLAYS, DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIME,
)
STAR_TABLES = WAREHOUSE_TABLES[2:]
SPECS = {s.name: s for s in WAREHOUSE_TABLES}

# Raw log keys (camelCase) and the staging column each one fills.
LOG_KEYS = {
    "artist": "artist", "auth": "auth", "firstName": "first_name", "gender": "gender",
    "itemInSession": "item_in_session", "lastName": "last_name", "length": "length",
    "level": "level", "location": "location", "method": "method", "page": "page",
    "registration": "registration", "sessionId": "session_id", "song": "song",
    "status": "status", "ts": "ts", "userAgent": "user_agent", "userId": "user_id",
}

# The 19 columns of a raw log record as delivered (file name plus the 18 keys).
RAW_LOG_COLUMNS = ["file_name"] + list(LOG_KEYS)

# The page value that marks a song play.
PLAY_PAGE = "NextSong"

"""Table specifications: column types, required columns, widths, keys and layout.

Every table of the pipeline is described once here.  Loaders, builders,
quality checks and writers all read these specs, so a change of type or
constraint happens in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared string widths.  Undeclared strings default to 256 characters and
# single-character columns to 1; ids of songs and artists are 19 wide.
DEFAULT_WIDTH = 256


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    key: str | None = None
    sort_key: str | None = None
    bucket_key: str | None = None
    # String columns whose declared width is enforced when the table is built.
    checked_widths: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def width_of(self, column: str) -> int | None:
        """Declared width of a string column, or None for other types."""
        dtype = self.schema[column].dataType
        if not isinstance(dtype, T.StringType):
            return None
        return self.widths.get(column, DEFAULT_WIDTH)

    def string_widths(self) -> dict[str, int]:
        return {c: self.width_of(c) for c in self.columns if self.width_of(c) is not None}


def struct_of(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    name="staging_events",
    schema=struct_of(
        ("artist", S), ("auth", S), ("firstname", S), ("gender", S),
        ("iteminsession", I), ("lastname", S), ("length", D), ("level", S),
        ("location", S), ("method", S), ("page", S), ("registration", L),
        ("sessionid", I), ("song", S), ("status", I), ("ts", L),
        ("useragent", S), ("userid", I),
    ),
    widths={"gender": 1},
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    schema=struct_of(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
        ("artist_longitude", D), ("artist_location", S), ("artist_name", S),
        ("song_id", S), ("title", S), ("duration", D), ("year", I),
    ),
    widths={"artist_id": 19, "song_id": 19},
)

USERS_MAX_TS = TableSpec(
    name="users_max_ts",
    schema=struct_of(("userid", I), ("mx_ts", L)),
    required=("userid", "mx_ts"),
    sort_key="userid",
)

USERS = TableSpec(
    name="users",
    schema=struct_of(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    required=("user_id", "first_name", "last_name", "level"),
    widths={"gender": 1},
    key="user_id",
    sort_key="user_id",
)

SONGS = TableSpec(
    name="songs",
    schema=struct_of(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    required=("song_id", "title", "artist_id", "duration"),
    widths={"song_id": 19, "artist_id": 19},
    key="song_id",
    sort_key="song_id",
    bucket_key="song_id",
    checked_widths=("song_id", "artist_id", "title"),
)

ARTISTS = TableSpec(
    name="artists",
    schema=struct_of(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    required=("artist_id", "name"),
    widths={"artist_id": 19},
    key="artist_id",
    sort_key="artist_id",
)

TIME = TableSpec(
    name="time",
    schema=struct_of(
        ("start_time", TS), ("hour", I), ("day", I), ("week", I),
        ("month", I), ("year", I), ("weekday", I),
    ),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key="start_time",
    sort_key="start_time",
)

SONGPLAYS = TableSpec(
    name="songplays",
    schema=struct_of(
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S),
        ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
        ("user_agent", S),
    ),
    required=("songplay_id", "start_time", "user_id", "level", "song_id",
              "artist_id", "session_id", "user_agent"),
    widths={"song_id": 19, "artist_id": 19},
    key="songplay_id",
    sort_key="song_id",
    bucket_key="song_id",
)

# The fact columns that identify a play; the generated id numbers them.
SONGPLAY_COLUMNS = [c for c in SONGPLAYS.columns if c != "songplay_id"]

# Tables in the order the pipeline loads and builds them.
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (USERS_MAX_TS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS)

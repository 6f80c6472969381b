"""Content hash keys for plays and artists.

Each key is the MD5 of its columns concatenated without a separator, and is null if any column is null. They
are defined as SQL strings so that DataFrames and catalog views share one definition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from playlog.schemas import ARTIST_IDENTITY_COLUMNS

# Cast the timestamp to a string, because date_format would apply the session time zone.
PLAY_KEY_SQL = (
    "md5(concat(artist_mbid, artist_name, cast(streamable AS string), mbid, album_mbid, album_name, "
    "song_name, song_url, substring_index(cast(dt_listen AS string), '.', 1)))"
)
ARTIST_KEY_SQL = f"md5(concat({', '.join(ARTIST_IDENTITY_COLUMNS)}))"


def play_key() -> Column:
    """Return the hash key of the nine play columns. The listener is not part of the key."""
    return expr(PLAY_KEY_SQL)


def artist_key() -> Column:
    """Return the hash key of the artist name, catalog id and URL."""
    return expr(ARTIST_KEY_SQL)

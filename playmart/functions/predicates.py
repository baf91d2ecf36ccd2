"""Row predicates for plays, artists and user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def is_play(page: str | Column = "page") -> Column:
    """A song play: page is exactly 'NextSong' (case and blanks count, null is not a play)."""
    return F.col(page) == F.lit(PLAY_PAGE) if isinstance(page, str) else page == F.lit(PLAY_PAGE)


def names_artist(artist: str = "artist") -> Column:
    """The row names an artist: neither null nor the empty string (blanks count as a name)."""
    return F.col(artist).isNotNull() & (F.col(artist) != F.lit(""))


def digit_user_id(user_id: str = "userId") -> Column:
    """The text user id as a bigint when it is all digits, else null."""
    c = F.col(user_id)
    return F.when(c.rlike(r"^[0-9]+\z"), F.expr(f"try_cast(`{user_id}` as bigint)"))

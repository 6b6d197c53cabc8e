"""Genre normalisation for the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    lower,
    size,
    transform,
    trim,
    when,
)

NO_GENRE = "(none)"


def explode_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``df`` to ``movies`` on ``movie_id`` and explode each row into one row per ``genre``.

    Genres are trimmed, lower-cased and deduplicated per movie. A movie that is missing from ``movies``
    or has no non-empty genre gets `NO_GENRE`.
    """
    normalised_genres = transform("genres", lambda genre: lower(trim(genre)))
    movie_genres = movies.select(
        "movie_id",
        array_distinct(F.filter(normalised_genres, lambda genre: genre != "")).alias(
            "genres"
        ),
    )
    genres = when(size("genres") > 0, col("genres")).otherwise(array(lit(NO_GENRE)))
    return df.join(movie_genres, "movie_id", "left").select(
        *df.columns, explode(genres).alias("genre")
    )

"""Reference SQL queries for the exact jobs in `profiling`."""

from reelwise.plans.inputs_sql import GENRES, LATEST, VALID_PREDICATE

UNKNOWN_IDS = """WITH
rated AS (SELECT 'user' AS side, user_id AS id FROM ratings UNION ALL SELECT 'movie', movie_id FROM ratings),
known AS (SELECT 'user' AS side, user_id AS id FROM user_profiles UNION ALL SELECT 'movie', movie_id FROM movies),
ranges AS (SELECT side, max(id) AS largest FROM known GROUP BY side)
SELECT side, id, count(*) AS n_rows, id < 1 OR largest IS NULL OR id > largest AS out_of_range
FROM rated ANTI JOIN known USING (side, id) LEFT JOIN ranges USING (side)
WHERE id IS NOT NULL GROUP BY side, id, largest"""

UTILITY_MATRIX_PROFILE = f"""WITH {LATEST}
SELECT count(*) AS n_ratings, count(*) FILTER (label = 0) AS n_zero_labels,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    max(user_id) AS max_user_id, max(movie_id) AS max_movie_id,
    n_ratings / nullif(n_users * n_movies, 0) AS density, avg(label) AS mean_label
FROM latest"""

ACTIVITY_HISTOGRAM = f"""WITH {LATEST},
sizes AS (
    SELECT 'user' AS side, count(*) AS n FROM latest GROUP BY user_id
    UNION ALL SELECT 'movie', count(*) FROM latest GROUP BY movie_id)
SELECT side, CAST(pow(2, floor(log2(n + 0.5))) AS BIGINT) AS size_from, count(*) AS n_ids,
    CAST(sum(n) AS BIGINT) AS n_ratings, max(n) AS largest, CAST(sum(n * (n - 1)) AS BIGINT) AS n_pairs
FROM sizes GROUP BY ALL"""

MOVIE_RATING_STATS = f"""WITH {LATEST}
SELECT movie_id, title, count(label) AS n_ratings,
    [{", ".join(f"count(*) FILTER (label = {stars})" for stars in range(6))}] AS label_counts,
    avg(label) AS mean_label, sqrt(coalesce(sum(label * label), 0)) AS norm
FROM movies FULL JOIN latest USING (movie_id) GROUP BY ALL"""

USER_VECTORS = f"""WITH {LATEST}
SELECT user_id, (SELECT max(movie_id) FROM latest) AS dimension,
    list(movie_id - 1 ORDER BY movie_id) AS indices, list(CAST(label AS DOUBLE) ORDER BY movie_id) AS labels
FROM latest GROUP BY user_id"""

MOVIE_VECTORS = f"""WITH {LATEST}
SELECT movie_id, (user_id - 1) // 65536 AS block, (SELECT max(user_id) FROM latest) AS dimension,
    list(user_id - 1 ORDER BY user_id) AS indices, list(CAST(label AS DOUBLE) ORDER BY user_id) AS labels
FROM latest GROUP BY movie_id, block"""

# The exact counts that `profiling.approx_genre_audience` estimates.
EXACT_GENRE_AUDIENCE = f"""WITH {GENRES}
SELECT coalesce(genre, '(none)') AS genre, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_cells
FROM ratings LEFT JOIN genres USING (movie_id) WHERE {VALID_PREDICATE} GROUP BY ALL"""

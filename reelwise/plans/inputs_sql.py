"""Common table expressions (CTEs) shared by the jobs' reference SQL queries.

The queries run on DuckDB against views named after the input tables. They define each job's expected
output with default parameters for comparison in tests, and favour simplicity over performance.
"""

VALID_PREDICATE = (
    "user_id >= 1 AND movie_id >= 1 AND label BETWEEN 0 AND 5 AND rated_at >= 0"
)

CORRUPT_PREDICATE = """(user_id IS NULL OR movie_id IS NULL OR label IS NULL OR rated_at IS NULL
    OR label NOT BETWEEN 0 AND 5 OR rated_at < 0)"""

PARSED_LINES = """
split_lines AS (SELECT *, string_split(raw_line, '_') AS fields FROM rating_lines),
numbers AS (
    SELECT *, [CASE WHEN len(fields) = 4 AND regexp_full_match(field, '-?[0-9]{1,18}')
                    THEN CAST(field AS BIGINT) END FOR field IN fields] AS number
    FROM split_lines),
parsed AS (
    SELECT line_id, file_name, number[1] AS user_id, number[2] AS movie_id, number[3] AS label, number[4] AS rated_at,
        CASE WHEN raw_line = '' THEN 'blank'
             WHEN len(fields) <> 4 THEN 'field_count'
             WHEN list_count(number) < 4 THEN 'not_integer'
             WHEN number[3] NOT BETWEEN 0 AND 5 THEN 'bad_label'
             WHEN number[4] < 0 THEN 'bad_time'
             WHEN number[1] < 1 OR number[2] < 1 THEN 'bad_id'
             ELSE 'ok' END AS status
    FROM numbers)"""

GENRES = """
genres AS (
    SELECT DISTINCT movie_id, lower(trim(genre, ' ')) AS genre
    FROM (SELECT movie_id, unnest(genres) AS genre FROM movies)
    WHERE trim(genre, ' ') <> '')"""


def latest_ratings_cte(cte_name: str, relation: str) -> str:
    """Build a CTE with the latest valid rating per user and movie in ``relation``, and its split ``bucket``."""
    return f"""
{cte_name} AS (
    SELECT user_id, movie_id, CAST(label AS INTEGER) AS label, rated_at,
        CAST((5761 * CAST(user_id AS HUGEINT) + 503 * CAST(movie_id AS HUGEINT)) % 10000 AS INTEGER) AS bucket
    FROM {relation} WHERE {VALID_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, label DESC) = 1)"""


LATEST = latest_ratings_cte("latest", "ratings")
MERGED = latest_ratings_cte(
    "merged", "(SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)"
)

TRAIN_AND_TEST = f"""{LATEST},
train AS (SELECT * FROM latest WHERE bucket < 8000),
test AS (SELECT * FROM latest WHERE bucket >= 8000)"""


def movie_pairs_cte(ratings: str) -> str:
    """Build the ``pairs`` CTE: metrics for every ordered pair ``(a, b)`` of distinct movies in ``ratings``."""
    return f"""
margins AS (
    SELECT movie_id, sum(label) AS total, sum(label * label) AS squares,
        (SELECT count(DISTINCT user_id) FROM {ratings}) AS n
    FROM {ratings} GROUP BY movie_id),
products AS (
    SELECT x.movie_id AS a, y.movie_id AS b, count(*) AS n_common, sum(x.label * y.label) AS dot
    FROM {ratings} x JOIN {ratings} y USING (user_id) GROUP BY ALL),
pairs AS (
    SELECT x.movie_id AS a, y.movie_id AS b, coalesce(p.n_common, 0) AS n_common,
        CAST(coalesce(p.dot, 0) AS BIGINT) AS dot,
        CAST(x.squares + y.squares - 2 * coalesce(p.dot, 0) AS BIGINT) AS squared_distance,
        coalesce(p.dot, 0) / nullif(sqrt(x.squares * y.squares), 0) AS cosine,
        (x.n * coalesce(p.dot, 0) - x.total * y.total) / nullif(
            sqrt((x.n * x.squares - x.total * x.total) * (y.n * y.squares - y.total * y.total)), 0) AS correlation
    FROM margins x JOIN margins y ON x.movie_id <> y.movie_id
    LEFT JOIN products p ON p.a = x.movie_id AND p.b = y.movie_id)"""


def most_correlated_cte(n: int) -> str:
    """Build the ``closest`` CTE: each movie's ``n`` most positively correlated ``pairs``."""
    return f"""
closest AS (
    SELECT a, b, correlation, row_number() OVER (PARTITION BY a ORDER BY round(correlation, 9) DESC, b) AS place
    FROM pairs WHERE correlation > 0 QUALIFY place <= {n})"""


def correlation_features_cte(targets: str, history: str) -> str:
    """Build the ``examples`` CTE: features for targets with at least 150 correlated movies in the user's history."""
    return f"""
candidates AS (
    SELECT t.user_id, t.movie_id, t.label, t.bucket, h.label AS feature, row_number() OVER (
        PARTITION BY t.user_id, t.movie_id ORDER BY round(p.correlation, 9) DESC, h.movie_id) AS place
    FROM {targets} t JOIN {history} h USING (user_id) JOIN pairs p ON p.a = t.movie_id AND p.b = h.movie_id
    WHERE p.correlation IS NOT NULL QUALIFY place <= 150),
examples AS (
    SELECT user_id, movie_id, bucket, CAST(label AS DOUBLE) AS label,
        list(CAST(feature AS DOUBLE) ORDER BY place) AS features
    FROM candidates GROUP BY ALL HAVING count(*) = 150)"""


def votes(targets: str, history: str, thresholds: str = "70") -> str:
    """Build the ``votes`` CTE: a neighbour-vote prediction per threshold for each target with a rating history."""
    return f"""{movie_pairs_cte(history)},
thresholds AS (SELECT unnest([{thresholds}]) AS dist_thr),
ballots AS (
    SELECT t.user_id, t.movie_id, h.label, p.squared_distance
    FROM (SELECT DISTINCT user_id, movie_id FROM {targets}) t
    JOIN {history} h ON h.user_id = t.user_id AND h.movie_id <> t.movie_id
    LEFT JOIN pairs p ON p.a = t.movie_id AND p.b = h.movie_id),
means AS (
    SELECT user_id, movie_id, dist_thr, count(*) AS n_history,
        count(*) FILTER (squared_distance < dist_thr * dist_thr) AS n_voters,
        coalesce(avg(label) FILTER (squared_distance < dist_thr * dist_thr), avg(label)) AS mean
    FROM ballots, thresholds GROUP BY ALL),
votes AS (SELECT *, CAST(floor(mean) AS INTEGER) AS prediction FROM means)"""

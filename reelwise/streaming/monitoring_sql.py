"""Reference SQL for the results of the `monitoring` jobs after all input has been processed."""

from reelwise.plans.inputs_sql import (
    CORRUPT_PREDICATE,
    LATEST,
    VALID_PREDICATE,
    votes,
    latest_ratings_cte,
)

STREAM_INTEGRITY_MONITOR = f"""WITH
classified AS (SELECT DISTINCT *, {CORRUPT_PREDICATE} AS corrupt FROM rating_feed)
SELECT CAST(arrived_at AS DATE) AS arrival_date, CAST(hour(arrived_at) AS INTEGER) AS arrival_hour,
    count(*) AS n_events, count(*) FILTER (corrupt) AS n_corrupt,
    count(*) FILTER (NOT corrupt AND (user_id < 1 OR movie_id < 1)) AS n_bad_id,
    count(*) FILTER (NOT corrupt AND rated_at < epoch(date_trunc('second', arrived_at)) - 3600) AS n_late,
    NOT bool_or(corrupt) AS passed
FROM classified GROUP BY arrival_date, arrival_hour"""

STREAM_MOVIE_STATS = f"""WITH {latest_ratings_cte("latest", "rating_feed")}
SELECT movie_id, count(*) AS n_ratings, avg(label) AS mean_label, CAST(sum(label * label) AS BIGINT) AS squared_norm
FROM latest GROUP BY movie_id"""

STREAM_PREDICTION_ERROR = f"""WITH {LATEST},
arrivals AS (SELECT DISTINCT * FROM rating_feed WHERE {VALID_PREDICATE}), {votes("arrivals", "latest")}
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) - count(prediction) AS n_cold,
    count(prediction) AS n_scored, sqrt(avg(pow(label - prediction, 2))) AS rmse
FROM arrivals LEFT JOIN votes USING (user_id, movie_id) GROUP BY arrival_date"""

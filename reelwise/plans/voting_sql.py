"""SQL equivalents of the exact jobs in `voting`."""

from reelwise.plans.inputs_sql import (
    GENRES,
    LATEST,
    TRAIN_AND_TEST,
    most_correlated_cte,
    movie_pairs_cte,
    votes,
)

_SCORED = f"""{TRAIN_AND_TEST}, {votes("test", "train")},
scored AS (
    SELECT user_id, movie_id, label, n_history, n_voters, prediction,
        (label - prediction) * (label - prediction) AS squared_error
    FROM test JOIN votes USING (user_id, movie_id))"""

VOTE_PREDICTIONS = f"WITH {_SCORED} SELECT * FROM scored"

VOTE_THRESHOLD_SWEEP = f"""WITH {LATEST},
train AS (SELECT * FROM latest WHERE bucket < 6400),
validation AS (SELECT * FROM latest WHERE bucket >= 6400 AND bucket < 8000),
{votes("validation", "train", "20, 35, 70, 140, 280")},
scored AS (SELECT * FROM validation JOIN votes USING (user_id, movie_id)),
errors AS (
    SELECT dist_thr, count(label) AS n_scored, count(*) FILTER (n_voters > 0) AS n_voted,
        sqrt(avg(pow(label - prediction, 2))) AS rmse, sqrt(avg(pow(label - mean, 2))) AS unrounded_rmse
    FROM thresholds LEFT JOIN scored USING (dist_thr) GROUP BY dist_thr)
SELECT *, row_number() OVER (ORDER BY rmse NULLS LAST, dist_thr DESC) = 1 AS is_best FROM errors"""

VOTE_ERROR_BY_GENRE = f"""WITH {_SCORED}, {GENRES}
SELECT coalesce(genre, '(none)') AS genre, count(*) AS n_scored, count(*) FILTER (n_voters > 0) AS n_voted,
    sqrt(avg(squared_error)) AS rmse
FROM scored LEFT JOIN genres USING (movie_id) GROUP BY ALL"""

VOTE_ERROR_BY_AUDIENCE = f"""WITH {_SCORED}
SELECT coalesce(nullif(age_band, ''), 'unknown') AS age_band,
    CASE WHEN n_history >= 150 THEN 150 WHEN n_history >= 20 THEN 20 WHEN n_history >= 5 THEN 5 ELSE 1 END
        AS history_from,
    count(DISTINCT user_id) AS n_users, count(*) AS n_scored, sqrt(avg(squared_error)) AS rmse
FROM scored LEFT JOIN user_profiles USING (user_id) GROUP BY ALL"""

PEARSON_KNN_PREDICTIONS = f"""WITH {TRAIN_AND_TEST}, {movie_pairs_cte("train")},
neighbours AS (
    SELECT t.user_id, t.movie_id, h.label AS their_label, p.correlation
    FROM test t JOIN train h USING (user_id) JOIN pairs p ON p.a = t.movie_id AND p.b = h.movie_id
    WHERE p.correlation > 0
    QUALIFY row_number() OVER (
        PARTITION BY t.user_id, t.movie_id ORDER BY round(p.correlation, 9) DESC, h.movie_id) <= 150),
user_means AS (SELECT user_id, avg(label) AS mean FROM train GROUP BY user_id)
SELECT user_id, movie_id, label, CAST(count(correlation) AS INTEGER) AS n_neighbours,
    coalesce(sum(their_label * correlation) / sum(correlation), any_value(mean)) AS prediction
FROM test JOIN user_means USING (user_id) LEFT JOIN neighbours USING (user_id, movie_id) GROUP BY ALL"""

NEIGHBOUR_RECOMMENDATIONS = f"""WITH {LATEST}, {movie_pairs_cte("latest")}, {most_correlated_cte(20)},
scores AS (
    SELECT user_id, b AS movie_id, sum(label * correlation) AS score
    FROM latest JOIN closest ON a = latest.movie_id GROUP BY user_id, b)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS place,
    movie_id, score
FROM scores ANTI JOIN latest USING (user_id, movie_id) WHERE score > 0 QUALIFY place <= 10"""

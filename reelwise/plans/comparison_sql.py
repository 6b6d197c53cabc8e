"""SQL equivalents of the baseline jobs in `comparison`."""

from reelwise.plans.inputs_sql import LATEST, TRAIN_AND_TEST

BASELINE_RMSE = f"""WITH {TRAIN_AND_TEST},
predictors AS (SELECT unnest(['global_mean', 'movie_mean', 'user_mean', 'user_mean_floor']) AS predictor),
overall AS (SELECT avg(label) AS mu FROM train HAVING count(*) > 0),
known AS (
    SELECT label, movie_mean, user_mean FROM test
    LEFT JOIN (SELECT movie_id, avg(label) AS movie_mean FROM train GROUP BY ALL) USING (movie_id)
    LEFT JOIN (SELECT user_id, avg(label) AS user_mean FROM train GROUP BY ALL) USING (user_id)),
guesses AS (
    SELECT predictor, label, mu,
        CASE predictor WHEN 'global_mean' THEN mu WHEN 'movie_mean' THEN movie_mean
            WHEN 'user_mean' THEN user_mean ELSE floor(user_mean) END AS guess
    FROM known, overall, predictors)
SELECT predictor, count(label) AS n_scored, count(label) - count(guess) AS n_fallback,
    sqrt(avg(pow(label - coalesce(guess, mu), 2))) AS rmse, avg(abs(label - coalesce(guess, mu))) AS mae
FROM predictors LEFT JOIN guesses USING (predictor) GROUP BY predictor"""

_SWEEPS = ",".join(
    f"""
movies_{sweep} AS (
    SELECT movie_id, sum(centred - shift) / (count(*) + 5) AS shift
    FROM centred_train JOIN users_{sweep - 1} USING (user_id) GROUP BY movie_id),
users_{sweep} AS (
    SELECT user_id, sum(centred - shift) / (count(*) + 5) AS shift
    FROM centred_train JOIN movies_{sweep} USING (movie_id) GROUP BY user_id)"""
    for sweep in range(1, 11)
)

BIAS_BASELINE = f"""WITH {TRAIN_AND_TEST},
centred_train AS MATERIALIZED (SELECT *, label - avg(label) OVER () AS centred FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM train), {_SWEEPS}
SELECT user_id, movie_id, label,
    (SELECT avg(label) FROM train) + coalesce(u.shift, 0) + coalesce(m.shift, 0) AS prediction
FROM test LEFT JOIN users_10 u USING (user_id) LEFT JOIN movies_10 m USING (movie_id)"""

ROLLING_BACKTEST = f"""WITH {LATEST},
dated AS (SELECT *, rated_at // 7776000 AS period FROM latest),
past AS (
    SELECT p.period, user_id, movie_id, label
    FROM (SELECT DISTINCT period FROM dated) p JOIN dated ON dated.period < p.period),
known AS (
    SELECT period, label, overall, user_mean, movie_mean FROM dated
    JOIN (SELECT period, avg(label) AS overall FROM past GROUP BY ALL) USING (period)
    LEFT JOIN (SELECT period, user_id, avg(label) AS user_mean FROM past GROUP BY ALL) USING (period, user_id)
    LEFT JOIN (SELECT period, movie_id, avg(label) AS movie_mean FROM past GROUP BY ALL) USING (period, movie_id))
SELECT period, count(*) AS n_scored, count(*) - count(user_mean) AS n_cold_user,
    count(*) - count(movie_mean) AS n_cold_movie,
    sqrt(avg(pow(label - coalesce(user_mean, overall), 2))) AS user_rmse,
    sqrt(avg(pow(label - coalesce(movie_mean, overall), 2))) AS movie_rmse
FROM known GROUP BY period"""

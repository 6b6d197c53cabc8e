"""Reference SQL queries for the deterministic jobs in `splitting`."""

from reelwise.plans.inputs_sql import LATEST, TRAIN_AND_TEST

_SPLIT = "CASE WHEN bucket < 6400 THEN 'train' WHEN bucket < 8000 THEN 'validation' ELSE 'test' END"

SPLIT_RATINGS = f"""WITH {LATEST}
SELECT user_id, movie_id, label, {_SPLIT} AS split FROM latest"""

SPLIT_USERS = f"""WITH {LATEST},
by_user AS (SELECT user_id, label, 5761 * CAST(user_id AS HUGEINT) % 10000 AS bucket FROM latest)
SELECT user_id, {_SPLIT} AS split, count(*) AS n_ratings, count(*) FILTER (label > 0) AS n_scorable
FROM by_user GROUP BY ALL"""

SPLIT_BY_RECENCY = f"""WITH {LATEST}
SELECT user_id, movie_id, label,
    CASE WHEN count(*) OVER (PARTITION BY user_id) < 3 THEN 'train'
         WHEN row_number() OVER newest_first = 1 THEN 'test'
         WHEN row_number() OVER newest_first = 2 THEN 'validation' ELSE 'train' END AS split
FROM latest WINDOW newest_first AS (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC)"""

KFOLD_SIZES = f"""WITH {TRAIN_AND_TEST},
folds AS (SELECT CAST(unnest(range(10)) AS INTEGER) AS fold),
held_out AS (SELECT *, bucket % 10 AS fold FROM train),
fit AS (SELECT * FROM folds JOIN train ON bucket % 10 <> fold),
scorable AS (SELECT * FROM held_out SEMI JOIN fit u USING (fold, user_id) SEMI JOIN fit m USING (fold, movie_id))
SELECT fold,
    (SELECT count(*) FROM held_out WHERE fold = f.fold) AS n_held_out,
    (SELECT count(*) FROM fit WHERE fold = f.fold) AS n_fit,
    (SELECT count(DISTINCT user_id) FROM fit WHERE fold = f.fold) AS n_fit_users,
    (SELECT count(DISTINCT movie_id) FROM fit WHERE fold = f.fold) AS n_fit_movies,
    (SELECT count(*) FROM scorable WHERE fold = f.fold) AS n_scorable
FROM folds f"""

COLD_START_REPORT = f"""WITH {TRAIN_AND_TEST},
situations(situation, user_known, movie_known) AS (
    VALUES ('warm', true, true), ('cold_user', false, true), ('cold_movie', true, false), ('cold_both', false, false)),
classified AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
        movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM test)
SELECT situation, count(label) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    avg(label) AS mean_label, count(label) / nullif((SELECT count(*) FROM test), 0) AS share
FROM situations LEFT JOIN classified USING (user_known, movie_known) GROUP BY situation"""

HOLDOUT_HISTORIES = f"""WITH {TRAIN_AND_TEST}
SELECT * FROM (
    SELECT user_id, list(movie_id ORDER BY movie_id) AS train_movies, list(label ORDER BY movie_id) AS train_labels
    FROM train GROUP BY user_id)
JOIN (
    SELECT user_id, list(movie_id ORDER BY movie_id) AS test_movies, list(label ORDER BY movie_id) AS test_labels
    FROM test GROUP BY user_id) USING (user_id)"""

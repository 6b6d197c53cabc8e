"""SQL equivalents of the feature jobs in `feature_sets`."""

from reelwise.plans.inputs_sql import (
    LATEST,
    TRAIN_AND_TEST,
    correlation_features_cte,
    movie_pairs_cte,
)

EUCLID_FEATURES = f"""WITH {LATEST}, {movie_pairs_cte("latest")},
nearest AS (
    SELECT t.user_id, t.movie_id, t.label, h.movie_id AS neighbour_id, h.label AS feature, p.squared_distance,
        row_number() OVER (PARTITION BY t.user_id, t.movie_id ORDER BY p.squared_distance, h.movie_id) AS place
    FROM latest t JOIN latest h USING (user_id) JOIN pairs p ON p.a = t.movie_id AND p.b = h.movie_id
    QUALIFY place <= 2)
SELECT user_id, movie_id, CAST(label AS DOUBLE) AS label, list(neighbour_id ORDER BY place) AS neighbour_ids,
    list(CAST(feature AS DOUBLE) ORDER BY place) AS features,
    list(squared_distance ORDER BY place) AS squared_distances
FROM nearest GROUP BY ALL"""

FEATURE_SKIP_REASONS = f"""WITH {LATEST}, {movie_pairs_cte("latest")},
outcomes AS (SELECT unnest(['too_few_movies', 'undefined_correlation', 'kept']) AS outcome),
classified AS (
    SELECT t.user_id, t.movie_id,
        CASE WHEN count(p.b) < 150 THEN 'too_few_movies'
             WHEN count(p.correlation) < 150 THEN 'undefined_correlation' ELSE 'kept' END AS outcome
    FROM latest t JOIN latest h USING (user_id) LEFT JOIN pairs p ON p.a = t.movie_id AND p.b = h.movie_id
    GROUP BY t.user_id, t.movie_id)
SELECT outcome, count(user_id) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM outcomes LEFT JOIN classified USING (outcome) GROUP BY outcome"""

HOLDOUT_PEARSON_FEATURES = f"""WITH {TRAIN_AND_TEST}, {movie_pairs_cte("train")}, {correlation_features_cte("latest", "train")}
SELECT user_id, movie_id, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS split, label, features
FROM examples"""

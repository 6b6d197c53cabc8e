"""Reference SQL queries for the jobs in `movie_pairs`."""

from reelwise.plans.inputs_sql import (
    LATEST,
    MERGED,
    most_correlated_cte,
    movie_pairs_cte,
)

_PAIRS = f"{LATEST}, {movie_pairs_cte('latest')}"

CO_RATING_SUMS = f"""WITH {_PAIRS}
SELECT a AS movie_a, b AS movie_b, n_common, dot, cosine FROM pairs WHERE a < b AND n_common > 0"""

MOVIE_CORRELATION = f"""WITH {_PAIRS}
SELECT a AS movie_a, b AS movie_b, CASE WHEN abs(correlation) < 1e-12 THEN 0 ELSE correlation END AS correlation
FROM pairs WHERE a < b AND n_common > 0"""

TOP_CORRELATED_MOVIES = f"""WITH {_PAIRS}, {most_correlated_cte(20)}
SELECT a AS movie_id, CAST(place AS INTEGER) AS place, b AS neighbour_id, correlation FROM closest"""

MOVIE_PAIRS_WITHIN = f"""WITH {_PAIRS}
SELECT a AS movie_a, b AS movie_b, squared_distance FROM pairs WHERE a < b AND squared_distance < 70 * 70"""

NEAREST_MOVIES = f"""WITH {_PAIRS}
SELECT a AS movie_id, CAST(row_number() OVER (PARTITION BY a ORDER BY squared_distance, b) AS INTEGER) AS place,
    b AS neighbour_id, squared_distance
FROM pairs QUALIFY place <= 10"""

MOVIE_NEIGHBOUR_GROUPS = f"""WITH RECURSIVE {_PAIRS}, {most_correlated_cte(5)},
links AS MATERIALIZED (SELECT x.a, x.b FROM closest x JOIN closest y ON x.a = y.b AND x.b = y.a),
reached(movie_id, other) AS (
    SELECT movie_id, movie_id FROM margins
    UNION SELECT movie_id, b FROM reached JOIN links ON other = a)
SELECT movie_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY movie_id"""

CO_RATING_REFRESH = f"""WITH {LATEST}, {MERGED},
both_ages AS (SELECT *, false AS is_new FROM latest UNION ALL SELECT *, true FROM merged)
SELECT x.movie_id AS movie_a, y.movie_id AS movie_b,
    count(*) FILTER (NOT is_new) AS old_common, count(*) FILTER (is_new) AS new_common,
    CAST(coalesce(sum(x.label * y.label) FILTER (NOT is_new), 0) AS BIGINT) AS old_dot,
    CAST(coalesce(sum(x.label * y.label) FILTER (is_new), 0) AS BIGINT) AS new_dot
FROM both_ages x JOIN both_ages y USING (user_id, is_new) WHERE x.movie_id < y.movie_id
GROUP BY x.movie_id, y.movie_id HAVING old_common <> new_common OR old_dot <> new_dot"""

"""Reference SQL for the results of the `serving` jobs after all input has been processed."""

from reelwise.plans.inputs_sql import LATEST, VALID_PREDICATE, votes

STREAM_SCORE_REQUESTS = f"""WITH {LATEST}, {votes("score_requests", "latest")}
SELECT DISTINCT request_id, coalesce(n_voters, 0) AS n_voters, prediction
FROM score_requests LEFT JOIN votes USING (user_id, movie_id)"""

STREAM_REQUEST_OUTCOMES = f"""
SELECT DISTINCT request_id, event_id, user_id, movie_id, label,
    (epoch_us(arrived_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM score_requests JOIN rating_feed USING (user_id, movie_id)
WHERE {VALID_PREDICATE} AND arrived_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS"""

"""SQL equivalent of the exact Pearson feature job in `file_jobs`."""

from reelwise.plans.inputs_sql import (
    PARSED_LINES,
    correlation_features_cte,
    movie_pairs_cte,
    latest_ratings_cte,
)

PEARSON_FEATURE_JOB = f"""WITH {PARSED_LINES}, {latest_ratings_cte("latest", "parsed")}, {movie_pairs_cte("latest")},
{correlation_features_cte("latest", "latest")}
SELECT user_id, movie_id, label, features FROM examples"""

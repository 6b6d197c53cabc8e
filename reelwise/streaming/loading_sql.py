"""SQL equivalents of the `loading` jobs' results after all input has been processed."""

from reelwise.plans.inputs_sql import MERGED, PARSED_LINES

STREAM_INGEST_LINES = f"""WITH {PARSED_LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS n_loaded,
    count(*) FILTER (status NOT IN ('ok', 'blank')) AS n_quarantined, count(*) FILTER (status = 'blank') AS n_blank,
    CAST(coalesce(sum(label) FILTER (status = 'ok'), 0) AS BIGINT) AS label_sum
FROM parsed GROUP BY file_name"""

STREAM_UPSERT_RATINGS = (
    f"WITH {MERGED} SELECT user_id, movie_id, label, rated_at FROM merged"
)

"""SQL equivalents of the jobs in `ingestion`."""

from reelwise.plans.inputs_sql import (
    CORRUPT_PREDICATE,
    LATEST,
    MERGED,
    PARSED_LINES,
    VALID_PREDICATE,
)

PARSE_RATING_LINES = f"""WITH {PARSED_LINES}
SELECT line_id, user_id, movie_id, label, rated_at, status FROM parsed"""

LOAD_AND_CHECK_RATINGS = f"""WITH {PARSED_LINES},
classified AS (SELECT *, status IN ('field_count', 'not_integer') AS malformed FROM parsed),
files AS (
    SELECT file_name, count(*) FILTER (status <> 'blank') AS n_lines, count(*) FILTER (malformed) AS n_malformed,
        count(*) FILTER (NOT malformed AND label NOT BETWEEN 0 AND 5) AS n_bad_label,
        count(*) FILTER (NOT malformed AND rated_at < 0) AS n_bad_time,
        count(*) FILTER (NOT malformed AND (user_id < 1 OR movie_id < 1)) AS n_bad_id
    FROM classified GROUP BY file_name)
SELECT *, n_malformed + n_bad_label + n_bad_time = 0 AS accepted, CASE WHEN accepted THEN n_lines ELSE 0 END AS n_loaded
FROM files"""

INTEGRITY_REPORT = f"""
SELECT count(*) AS n_rows,
    count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR label IS NULL OR rated_at IS NULL) AS n_null,
    count(*) FILTER (label NOT BETWEEN 0 AND 5) AS n_bad_label,
    count(*) FILTER (rated_at < 0) AS n_bad_time,
    count(*) FILTER ({CORRUPT_PREDICATE}) AS n_corrupt,
    count(*) FILTER (user_id < 1 OR movie_id < 1) AS n_bad_id,
    count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
        - count(DISTINCT (user_id, movie_id)) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL) AS n_surplus,
    n_corrupt = 0 AS passed
FROM ratings"""

CURRENT_RATINGS = f"""WITH {LATEST},
counts AS (
    SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT (label, rated_at)) AS n_versions
    FROM ratings WHERE {VALID_PREDICATE} GROUP BY ALL)
SELECT user_id, movie_id, label, rated_at, n_rows, n_versions FROM latest JOIN counts USING (user_id, movie_id)"""

MERGE_RATING_FEED = f"""WITH {LATEST}, {MERGED},
touched AS (SELECT DISTINCT user_id, movie_id, true AS in_feed FROM rating_feed WHERE {VALID_PREDICATE})
SELECT user_id, movie_id, m.label, m.rated_at,
    CASE WHEN l.label IS NULL THEN 'inserted'
         WHEN l.label <> m.label OR l.rated_at <> m.rated_at THEN 'updated'
         WHEN in_feed THEN 'kept' ELSE 'untouched' END AS outcome
FROM merged m LEFT JOIN latest l USING (user_id, movie_id) LEFT JOIN touched USING (user_id, movie_id)"""

EXPORT_DELIMITED_RATINGS = f"""WITH {LATEST}
SELECT user_id, movie_id, concat_ws('_', user_id, movie_id, label, rated_at) AS raw_line FROM latest"""

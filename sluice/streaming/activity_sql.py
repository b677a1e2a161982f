"""Reference SQL (DuckDB dialect) stating what the activity stream converges to."""

UPLOAD_ACTIVITY_STREAM_SQL = r"""
WITH firsts AS (
  SELECT parent || '/' || name AS path, arg_min(size, listed_at) AS size, min(listed_at) AS first_at
  FROM upload_tree WHERE NOT isdir GROUP BY 1
)
SELECT split_part(path, '/', 3) AS folder, CAST(first_at AS DATE) AS day, count(*) AS n_new_files,
       sum(size) AS new_bytes
FROM firsts GROUP BY 1, 2"""

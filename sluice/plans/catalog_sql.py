"""Reference SQL (DuckDB dialect) stating what the catalog jobs return."""

from sluice.plans.intake_sql import FRESH_VALIDATED, INVENTORY

NEW_FILES = FRESH_VALIDATED + r""",
newf AS (
  SELECT * FROM fresh
  WHERE is_valid AND hash NOT IN (SELECT fhash FROM origins WHERE fhash IS NOT NULL)
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hash ORDER BY pack_id, ctype, fname, fpath) AS rn
                 FROM newf) WHERE rn = 1
),
new_rows AS (
  SELECT (SELECT coalesce(max(id), 0) FROM origins) + row_number() OVER (ORDER BY hash) AS id,
         jurisdiction_osmid AS jurisd_osm_id, pack_id, hash AS fhash, fname, ctype,
         true AS is_valid, true AS is_open, fpath, username, jurisdiction_label, size, ext, hashtype,
         'ingest1' AS staging_db
  FROM firsts
)"""

SELECT_NEW_CONTENT_SQL = "WITH " + NEW_FILES + """
SELECT DISTINCT fpath || '/' || fname AS source_path, hash || '.' || ext AS target_name, hash, ext FROM newf"""

PUBLISH_CONTENT_STORE_SQL = "WITH " + NEW_FILES + r""",
plan AS (SELECT DISTINCT fpath || '/' || fname AS source_path, hash || '.' || ext AS target_name, hash FROM newf),
targets AS (SELECT target_name, min(hash) AS hash, min(source_path) AS source_path FROM plan GROUP BY target_name)
SELECT t.target_name, t.hash, t.source_path, l.content_len AS size, 'copied' AS status
FROM targets t JOIN listing l ON l.path = t.source_path"""

REGISTER_ORIGINS_SQL = "WITH " + NEW_FILES + """
SELECT * FROM new_rows
UNION ALL
SELECT id, jurisd_osm_id, pack_id, fhash, fname, ctype, is_valid, is_open, fmeta.fpath, fmeta.username,
       fmeta.jurisdiction_label, fmeta.size, fmeta.ext, fmeta.hashtype, config.staging_db
FROM origins"""

INTAKE_RUN_SQL = "WITH " + NEW_FILES + "\nSELECT * FROM new_rows"

# The same for one user alone.
USER_INTAKE_RUN_SQL = INTAKE_RUN_SQL.replace("FROM accounts\n  WHERE", "FROM accounts\n  WHERE username = 'tavrelo' AND")

WRITE_CHECKSUM_MANIFESTS_SQL = "WITH " + INVENTORY + """
SELECT fpath, string_agg(sha256 || ' *' || fname || chr(10), '' ORDER BY fname) AS manifest_text,
       count(*) AS n_files
FROM inventory WHERE NOT isdir GROUP BY fpath"""

ORIGIN_STATUS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE is_open AND is_valid) AS n_open_valid,
       count(*) FILTER (WHERE is_open AND NOT is_valid) AS n_open_invalid
FROM origins"""

_STEPS = r"""
steps AS (
  SELECT id AS origin_id, 1 AS k, 'workarea' AS step, 'orig' || id AS arg, NULL AS target, NULL::INTEGER AS srid
  FROM origins WHERE is_open AND is_valid
  UNION ALL
  SELECT id, 2, 'unzip', fmeta.fpath || '/' || fname, NULL, NULL
  FROM origins WHERE is_open AND is_valid AND lower(fmeta.ext) = 'zip'
  UNION ALL
  SELECT id, 3, 'load_shapefile', regexp_replace(fname, '\.[^./]+$', '') || '.shp', 't' || id || '_01', 31983
  FROM origins WHERE is_open AND is_valid AND ctype = 'lotes'
),
numbered AS (
  SELECT origin_id, CAST(row_number() OVER (PARTITION BY origin_id ORDER BY k) AS INTEGER) AS step_no,
         step, arg, target, srid FROM steps
)"""

PLAN_INGEST_STEPS_SQL = "WITH " + _STEPS + "\nSELECT origin_id, step_no, step, arg, target, srid FROM numbered"

OPEN_ORIGIN_WORKLIST_SQL = "WITH " + _STEPS + """
SELECT o.id, o.fname, o.ctype, CAST(count(*) AS INTEGER) AS n_steps,
       list({'step_no': n.step_no, 'step': n.step, 'arg': n.arg, 'target': n.target, 'srid': n.srid}
            ORDER BY n.step_no) AS steps
FROM origins o JOIN numbered n ON n.origin_id = o.id
GROUP BY o.id, o.fname, o.ctype"""

CATALOG_INTEGRITY_CHECK_SQL = r"""
SELECT id, 'null_hash' AS problem, NULL AS detail FROM origins WHERE fhash IS NULL
UNION ALL
SELECT id, 'repeated_hash', fhash FROM origins o
WHERE fhash IS NOT NULL AND (SELECT count(*) FROM origins p WHERE lower(p.fhash) = lower(o.fhash)) > 1
UNION ALL
SELECT id, 'bad_hash', fhash FROM origins WHERE fhash IS NOT NULL AND NOT regexp_full_match(fhash, '[0-9A-Fa-f]{64}')
UNION ALL
SELECT id, 'open_invalid', NULL FROM origins WHERE is_open AND NOT is_valid
UNION ALL
SELECT id, 'no_path', NULL FROM origins WHERE fmeta IS NULL OR fmeta.fpath IS NULL"""

CATALOG_GONE_FILES_SQL = r"""
WITH listing AS (
  SELECT sha256(content) AS sha256 FROM (
    SELECT *, row_number() OVER (PARTITION BY parent || '/' || name ORDER BY listed_at DESC) AS rn FROM upload_tree)
  WHERE rn = 1 AND NOT isdir
)
SELECT o.id, o.fhash, (SELECT count(*) FROM listing l WHERE l.sha256 = lower(o.fhash)) AS n_copies,
       CASE WHEN (SELECT count(*) FROM listing l WHERE l.sha256 = lower(o.fhash)) > 0 THEN 'present' ELSE 'gone' END
FROM origins o WHERE o.fhash IS NOT NULL"""

STORE_DEDUP_SAVINGS_SQL = "WITH " + NEW_FILES + r""",
valid AS (SELECT * FROM fresh WHERE is_valid)
SELECT v.username, count(*) AS n_valid, sum(v.size) AS valid_bytes,
       coalesce((SELECT count(*) FROM firsts f WHERE f.username = v.username), 0) AS n_new,
       coalesce((SELECT sum(size) FROM firsts f WHERE f.username = v.username), 0) AS new_bytes,
       count(*) FILTER (WHERE v.hash IN (SELECT fhash FROM origins WHERE fhash IS NOT NULL)) AS n_known
FROM valid v GROUP BY v.username"""

STALE_OPEN_ORIGINS_SQL = r"""
WITH listing AS (
  SELECT parent || '/' || name AS path, sha256(content) AS h FROM (
    SELECT *, row_number() OVER (PARTITION BY parent || '/' || name ORDER BY listed_at DESC) AS rn FROM upload_tree)
  WHERE rn = 1 AND NOT isdir
)
SELECT o.id, o.fmeta.fpath AS fpath, o.fname, o.fhash, l.h AS current_hash,
       CASE WHEN l.path IS NULL THEN 'gone' ELSE 'changed' END AS status
FROM origins o LEFT JOIN listing l ON l.path = o.fmeta.fpath || '/' || o.fname
WHERE o.is_open AND (l.path IS NULL OR lower(o.fhash) IS DISTINCT FROM l.h)"""

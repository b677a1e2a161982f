"""Reference SQL (DuckDB dialect) stating what the jobs on the content store return."""

from sluice.plans.intake_sql import CURRENT_LISTING

STORE = r"""
store AS (
  SELECT path, size, lower(nullif(regexp_extract(path, '([^/]*)\.[^./]*$', 1), '')) AS digest, sha256(content) AS sha256, octet_length(content) AS n
  FROM store_listing
),
digests AS (SELECT DISTINCT lower(fhash) AS hash FROM origins WHERE fhash IS NOT NULL)"""

STORE_ORPHAN_FILES_SQL = "WITH " + STORE + """
SELECT 'unreferenced' AS problem, path AS item, size FROM store
WHERE digest IS NULL OR digest NOT IN (SELECT hash FROM digests)
UNION ALL
SELECT 'no_store_file', hash, NULL FROM digests WHERE NOT EXISTS (SELECT 1 FROM store WHERE digest = hash)"""

REPAIR_CONTENT_STORE_SQL = "WITH " + STORE + "," + CURRENT_LISTING + """,
broken AS (
  SELECT hash, CASE WHEN EXISTS (SELECT 1 FROM store WHERE digest = hash) THEN 'corrupt' ELSE 'missing' END AS problem
  FROM digests WHERE NOT EXISTS (SELECT 1 FROM store WHERE digest = hash AND sha256 = hash)
),
sources AS (SELECT sha256 AS hash, min(path) AS source_path FROM listing WHERE NOT isdir GROUP BY sha256)
SELECT hash, problem, source_path, CASE WHEN source_path IS NULL THEN 'lost' ELSE 'repaired' END AS status
FROM broken LEFT JOIN sources USING (hash)"""

RESTORE_UPLOADS_SQL = "WITH " + STORE + """,
files AS (
  SELECT fmeta.fpath || '/' || fname AS path, id AS origin_id, lower(fhash) AS hash FROM origins WHERE fmeta.fpath IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fmeta.fpath || '/' || fname ORDER BY id DESC) = 1
)
SELECT path, origin_id, hash, (SELECT max(n) FROM store WHERE digest = hash AND sha256 = hash) AS size,
       CASE WHEN EXISTS (SELECT 1 FROM store WHERE digest = hash AND sha256 = hash) THEN 'restored'
            WHEN EXISTS (SELECT 1 FROM store WHERE digest = hash) THEN 'corrupt' ELSE 'missing' END AS status
FROM files"""

PUBLIC_DOWNLOAD_INDEX_SQL = "WITH " + STORE + """,
known AS (
  SELECT lower(fhash) AS hash, * FROM origins WHERE is_valid AND fhash IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(fhash) ORDER BY id) = 1
)
SELECT s.path, s.size, k.id AS origin_id, k.fname, k.ctype, k.pack_id, p.title, p.license, d.name AS donor_name,
       j.isolabel_ext AS jurisdiction, j.name AS jurisdiction_name
FROM store s JOIN known k ON s.digest = k.hash
LEFT JOIN (SELECT DISTINCT * FROM donated_packs) p ON p.pack_id = k.pack_id
LEFT JOIN donors d ON d.donor_id = p.donor_id
LEFT JOIN jurisdictions j ON j.osm_id = k.jurisd_osm_id"""

"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from sluice.plans.intake_sql import CURRENT_LISTING, INVENTORY, MANIFESTS, USERS_AND_PACKS, VALIDATED

_VERIFY = CURRENT_LISTING + "," + MANIFESTS + r""",
mdirs AS (SELECT DISTINCT parent AS refpath FROM listing WHERE NOT isdir AND name = 'sha256sum.txt'),
declared AS (SELECT refpath, file AS fname, n_hashes, CASE WHEN n_hashes = 1 THEN hash END AS declared_hash FROM digests),
present AS (
  SELECT parent AS refpath, name AS fname, sha256 AS actual_hash FROM listing
  WHERE NOT isdir AND name <> 'sha256sum.txt' AND parent IN (SELECT refpath FROM mdirs)
),
verified AS (
  SELECT coalesce(d.refpath, p.refpath) AS refpath, coalesce(d.fname, p.fname) AS fname, d.declared_hash,
         p.actual_hash,
         CASE WHEN d.n_hashes > 1 THEN 'conflict' WHEN p.fname IS NULL THEN 'missing_file'
              WHEN d.fname IS NULL THEN 'unlisted' WHEN lower(d.declared_hash) = p.actual_hash THEN 'ok'
              ELSE 'mismatch' END AS status
  FROM declared d FULL OUTER JOIN present p ON d.refpath = p.refpath AND d.fname = p.fname
)"""

VERIFY_CHECKSUMS_SQL = "WITH " + _VERIFY + "\nSELECT * FROM verified"

TAMPERED_UPLOADS_SQL = "WITH " + INVENTORY.replace(CURRENT_LISTING, _VERIFY, 1) + r"""
SELECT v.refpath AS fpath, v.fname, i.username, i.pack_id, v.declared_hash, v.actual_hash
FROM verified v JOIN inventory i ON i.fpath = v.refpath AND i.fname = v.fname
WHERE v.status = 'mismatch'"""

MANIFEST_COVERAGE_SQL = "WITH " + INVENTORY + "," + MANIFESTS + r"""
SELECT i.fpath, count(*) AS n_files,
       count(*) FILTER (WHERE d.n_hashes = 1) AS n_with_digest,
       count(*) FILTER (WHERE d.n_hashes > 1) AS n_conflicting,
       count(*) FILTER (WHERE d.n_hashes IS NULL) AS n_without,
       i.fpath IN (SELECT parent FROM listing WHERE NOT isdir AND name = 'sha256sum.txt') AS has_manifest
FROM inventory i LEFT JOIN digests d ON d.refpath = i.fpath AND d.file = i.fname
WHERE NOT i.isdir GROUP BY i.fpath"""

PACK_COMPLETENESS_SQL = "WITH " + VALIDATED + r""",
vp AS (SELECT v.*, CASE WHEN ctype = 'std' AND fpath NOT LIKE '%/std' THEN fpath ELSE regexp_extract(fpath, '^(.*)/[^/]*$', 1) END AS pack_path
       FROM validated v WHERE NOT isdir),
mf AS (SELECT parent FROM listing WHERE NOT isdir AND name = 'sha256sum.txt')
SELECT p.pack_path, p.pack_id, p.username,
       (SELECT count(*) FROM vp WHERE vp.pack_path = p.pack_path) AS n_files,
       (SELECT count(*) FROM vp WHERE vp.pack_path = p.pack_path AND vp.is_valid) AS n_valid,
       coalesce((SELECT sum(size) FROM vp WHERE vp.pack_path = p.pack_path), 0) AS total_bytes,
       (SELECT count(DISTINCT ctype) FROM vp WHERE vp.pack_path = p.pack_path) AS n_ctypes,
       EXISTS (SELECT 1 FROM mf WHERE mf.parent = p.pack_path
               OR regexp_extract(mf.parent, '^(.*)/[^/]*$', 1) = p.pack_path) AS has_manifest,
       EXISTS (SELECT 1 FROM donated_packs r WHERE r.pack_id = p.pack_id) AS registered,
       (SELECT min(donor_id) FROM donated_packs r WHERE r.pack_id = p.pack_id) AS donor_id
FROM packs p"""

REGISTRY_GAPS_SQL = "WITH " + USERS_AND_PACKS + r""",
folders AS (SELECT pack_id, min(username) AS folder_user FROM packs GROUP BY pack_id),
reg AS (SELECT pack_id, min(user_resp) AS user_resp FROM (SELECT DISTINCT * FROM donated_packs) GROUP BY pack_id)
SELECT f.pack_id, 'unregistered' AS status, f.folder_user, NULL AS user_resp FROM folders f
WHERE f.pack_id NOT IN (SELECT pack_id FROM reg)
UNION ALL
SELECT r.pack_id, 'no_folder', NULL, r.user_resp FROM reg r WHERE r.pack_id NOT IN (SELECT pack_id FROM folders)
UNION ALL
SELECT pack_id, 'other_user', username, user_resp FROM packs JOIN donated_packs USING (pack_id) WHERE user_resp <> username
QUALIFY row_number() OVER (PARTITION BY pack_id ORDER BY username, user_resp) = 1"""

DONOR_CONTRIBUTIONS_SQL = "WITH " + VALIDATED + r""",
reg AS (SELECT DISTINCT pack_id, donor_id FROM donated_packs),
vf AS (SELECT * FROM validated WHERE NOT isdir)
SELECT d.donor_id,
       (SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') FROM donors x WHERE x.donor_id = d.donor_id) AS donor_name,
       count(DISTINCT d.pack_id) AS n_packs,
       count(DISTINCT d.pack_id) FILTER (WHERE d.pack_id IN (SELECT pack_id FROM packs)) AS n_found,
       (SELECT count(*) FROM vf WHERE vf.pack_id IN (SELECT pack_id FROM reg r WHERE r.donor_id = d.donor_id)) AS n_files,
       (SELECT count(*) FROM vf WHERE vf.is_valid AND vf.pack_id IN (SELECT pack_id FROM reg r WHERE r.donor_id = d.donor_id)) AS n_valid,
       coalesce((SELECT sum(size) FROM vf WHERE vf.is_valid AND vf.pack_id IN (SELECT pack_id FROM reg r WHERE r.donor_id = d.donor_id)), 0) AS valid_bytes
FROM reg d GROUP BY d.donor_id"""

DONOR_PACK_TIMELINE_SQL = r"""
SELECT d.country, CAST(date_trunc('month', p.accepted_date) AS DATE) AS month,
       count(DISTINCT p.pack_id) AS n_packs, count(DISTINCT p.donor_id) AS n_donors
FROM (SELECT DISTINCT * FROM donated_packs) p LEFT JOIN donors d ON d.donor_id = p.donor_id
GROUP BY 1, 2"""

REJECTION_REASONS_BY_USER_SQL = "WITH " + VALIDATED + r"""
SELECT username, count(*) AS n_files, count(*) FILTER (WHERE is_valid) AS n_valid,
       count(*) FILTER (WHERE contains(coalesce(is_valid_err, ''), '#ER01')) AS n_er01,
       count(*) FILTER (WHERE contains(coalesce(is_valid_err, ''), '#ER03')) AS n_er03,
       count(*) FILTER (WHERE contains(coalesce(is_valid_err, ''), '#ER04')) AS n_er04
FROM validated GROUP BY username"""

INTAKE_STATUS_ROLLUP_SQL = "WITH " + VALIDATED + r""",
vf AS (SELECT substr(jurisdiction_label, 1, 2) AS country, * FROM validated WHERE NOT isdir)
SELECT 2 AS level, country, username, count(*), count(*) FILTER (WHERE is_valid), coalesce(sum(size), 0)
FROM vf GROUP BY country, username
UNION ALL
SELECT 1, country, NULL, count(*), count(*) FILTER (WHERE is_valid), coalesce(sum(size), 0) FROM vf GROUP BY country
UNION ALL
SELECT 0, NULL, NULL, count(*), count(*) FILTER (WHERE is_valid), coalesce(sum(size), 0) FROM vf"""

TOP_USERS_BY_VALID_BYTES_SQL = "WITH " + VALIDATED + r"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(size) DESC, username) AS INTEGER) AS rank, username,
         sum(size) AS valid_bytes, count(*) AS n_valid
  FROM validated WHERE NOT isdir AND is_valid GROUP BY username)
WHERE rank <= 10"""

LARGEST_FILES_PER_JURISDICTION_SQL = "WITH " + INVENTORY + r"""
SELECT * FROM (
  SELECT jurisdiction_label,
         CAST(row_number() OVER (PARTITION BY jurisdiction_label ORDER BY size DESC, fpath, fname) AS INTEGER) AS pos,
         fpath, fname, size
  FROM inventory WHERE NOT isdir)
WHERE pos <= 3"""

FILE_TYPE_MISMATCH_SQL = "WITH " + INVENTORY + r""",
d AS (
  SELECT fpath, fname, ext, size,
         CASE WHEN octet_length(content) = 0 THEN 'empty'
              WHEN starts_with(hex(content), '504B0304') OR starts_with(hex(content), '504B0506') THEN 'zip'
              WHEN starts_with(hex(content), '255044462D') THEN 'pdf'
              WHEN starts_with(hex(content), '1F8B') THEN 'gz' ELSE 'other' END AS detected
  FROM classified WHERE NOT isdir AND lower(ext) IN ('zip', 'pdf', 'gz')
)
SELECT fpath, fname, ext, detected, size FROM d WHERE detected <> lower(ext)"""

DUPLICATE_CONTENT_GROUPS_SQL = "WITH " + CURRENT_LISTING + r"""
SELECT sha256 AS hash, count(*) AS n_files, count(DISTINCT split_part(path, '/', 3)) AS n_users,
       count(DISTINCT name) AS n_names, max(content_len) AS size, max(content_len) * (count(*) - 1) AS wasted_bytes
FROM listing WHERE NOT isdir AND content_len > 0
GROUP BY sha256 HAVING count(*) >= 2"""

RELISTED_CHANGED_FILES_SQL = r"""
WITH r AS (SELECT DISTINCT parent || '/' || name AS path, listed_at, size, sha256(content) AS h
           FROM upload_tree WHERE NOT isdir)
SELECT path, min(listed_at), max(listed_at), count(DISTINCT h), arg_min(h, listed_at), arg_max(h, listed_at),
       arg_max(size, listed_at) - arg_min(size, listed_at)
FROM r GROUP BY path HAVING count(DISTINCT h) > 1"""

FILES_CHANGED_AFTER_ACCEPTANCE_SQL = "WITH " + INVENTORY + r"""
SELECT i.fpath, i.fname, i.pack_id, a.accepted_date, i.modification,
       CAST(date_diff('day', a.accepted_date, CAST(i.modification AS DATE)) AS INTEGER) AS days_after
FROM inventory i JOIN (SELECT DISTINCT pack_id, accepted_date FROM donated_packs WHERE accepted_date IS NOT NULL) a
     ON a.pack_id = i.pack_id
WHERE NOT i.isdir AND i.modification >= CAST(a.accepted_date + INTERVAL 1 DAY AS TIMESTAMP)"""

FOLDER_LAYOUT_AUDIT_SQL = "WITH " + USERS_AND_PACKS + r""",
d AS (SELECT path, parent, name FROM listing WHERE isdir),
hints AS (SELECT lower(isolabel_ext) AS lname, min(isolabel_ext) AS hint FROM jurisdictions GROUP BY 1)
SELECT d.path, r.username, 'outside_eclusa' AS reason, NULL AS label_hint
FROM d JOIN roots r ON r.user_root = '/home/' || r.username || '/_eclusa' AND d.parent = '/home/' || r.username
WHERE d.name <> '_eclusa'
UNION ALL
SELECT d.path, r.username, 'unknown_label', h.hint
FROM d JOIN roots r ON d.parent = r.user_root LEFT JOIN hints h ON h.lname = lower(d.name)
WHERE d.name NOT IN (SELECT isolabel_ext FROM jurisdictions)
UNION ALL
SELECT d.path, j.username, 'bad_pack_name', NULL FROM d JOIN jfolders j ON d.parent = j.jpath
WHERE NOT regexp_full_match(d.name, '_pk[0-9]+')
UNION ALL
SELECT d.path, p.username, 'too_deep', NULL
FROM d JOIN d s ON d.parent = s.path JOIN jfolders j ON true
     JOIN d pk ON pk.parent = j.jpath AND regexp_full_match(pk.name, '_pk[0-9]+') AND s.parent = pk.path
     JOIN (SELECT username, jpath FROM jfolders) p ON p.jpath = j.jpath"""

FLATTEN_PACK_DESCRIPTORS_SQL = r"""
WITH ok AS (SELECT *, json_keys(descriptor) AS dkeys,
                   CASE WHEN json_valid(defaults) AND json_type(defaults) = 'OBJECT' THEN defaults END AS dflt
            FROM pack_descriptors WHERE json_valid(descriptor) AND json_type(descriptor) = 'OBJECT'),
f AS (SELECT pack_id, unnest(range(CAST(json_array_length(descriptor, '$.files') AS BIGINT))) AS i, descriptor, dkeys, dflt,
             json_array_length(descriptor, '$.files') AS n
      FROM ok WHERE json_type(descriptor, '$.files') = 'ARRAY')
SELECT pack_id, CAST(i + 1 AS INTEGER) AS pos,
       json_extract_string(descriptor, '$.files[' || i || '].file') AS file,
       json_extract_string(descriptor, '$.files[' || i || '].layer') AS layer,
       TRY_CAST(json_extract(descriptor, '$.files[' || i || '].size') AS BIGINT) AS size,
       json_extract_string(descriptor, '$.files[' || i || '].sha256') AS sha256,
       i + 1 = n AS is_last,
       TRY_CAST(CASE WHEN list_contains(dkeys, 'srid') THEN json_extract_string(descriptor, '$.srid')
                     ELSE json_extract_string(dflt, '$.srid') END AS INTEGER) AS srid,
       CASE WHEN list_contains(dkeys, 'pack_version') THEN json_extract_string(descriptor, '$.pack_version')
            ELSE json_extract_string(dflt, '$.pack_version') END AS pack_version,
       coalesce(json_keys(descriptor, '$.layers'), []::VARCHAR[]) AS layers_keys
FROM f"""

DESCRIPTOR_VS_TREE_CHECK_SQL = "WITH " + INVENTORY + r""",
elems AS (SELECT * FROM (""" + FLATTEN_PACK_DESCRIPTORS_SQL + r""")),
cands AS (SELECT pack_id, fname AS file, content_len AS csize, sha256 AS csha FROM inventory WHERE NOT isdir),
judged AS (
  SELECT e.pack_id, e.pos, e.file,
         count(c.csha) AS n,
         coalesce(bool_or(c.csha IS NOT NULL AND (e.size IS NULL OR c.csize = e.size)
                          AND (e.sha256 IS NULL OR lower(e.sha256) = c.csha)), false) AS any_ok,
         coalesce(bool_or(c.csha IS NOT NULL AND (e.size IS NULL OR c.csize = e.size)), false) AS any_size
  FROM elems e LEFT JOIN cands c ON c.pack_id = e.pack_id AND c.file = e.file
  GROUP BY e.pack_id, e.pos, e.file
)
SELECT pack_id, pos, file,
       CASE WHEN n = 0 THEN 'missing' WHEN any_ok THEN 'ok' WHEN NOT any_size THEN 'size_mismatch'
            ELSE 'digest_mismatch' END AS status
FROM judged
UNION ALL
SELECT pack_id, NULL, NULL, 'bad_descriptor' FROM pack_descriptors
WHERE NOT (json_valid(descriptor) AND json_type(descriptor) = 'OBJECT')"""

# Exact counts the approximate distinct-content report is measured against.
EXACT_DISTINCT_CONTENTS_BY_COUNTRY_SQL = "WITH " + INVENTORY + r"""
SELECT substr(jurisdiction_label, 1, 2) AS country, struct_pack(n := count(*), d := count(DISTINCT sha256))
FROM inventory WHERE NOT isdir AND content_len > 0 GROUP BY 1"""

# Every file size per lower-cased extension, for checking approximate quantiles.
SIZES_BY_EXT_SQL = "WITH " + INVENTORY + r"""
SELECT lower(ext), size FROM classified WHERE NOT isdir"""

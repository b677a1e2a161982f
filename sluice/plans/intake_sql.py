"""Reference SQL (DuckDB dialect) stating what the intake jobs return.

These are independent, declarative restatements used to test the Spark jobs
over the same tables registered as views under their own names. They are
composed from shared common-table expressions: the current listing, users,
packs, inventory, extension check, uploaded digests and validation.
"""

CURRENT_LISTING = r"""
listing AS (
  SELECT parent || '/' || name AS path, parent, name, isdir, size, modification, listed_at,
         CASE WHEN NOT isdir THEN sha256(content) END AS sha256,
         CASE WHEN NOT isdir THEN octet_length(content) END AS content_len,
         content
  FROM (SELECT *, row_number() OVER (PARTITION BY parent || '/' || name ORDER BY listed_at DESC) AS rn
        FROM upload_tree)
  WHERE rn = 1
)"""

USERS_AND_PACKS = CURRENT_LISTING + r""",
users AS (
  SELECT DISTINCT username FROM accounts
  WHERE username IN (SELECT name FROM listing WHERE isdir AND parent = '/home')
),
roots AS (
  SELECT u.username,
         CASE WHEN EXISTS (SELECT 1 FROM listing l WHERE l.isdir AND l.name = '_eclusa'
                           AND l.parent = '/home/' || u.username)
              THEN '/home/' || u.username || '/_eclusa' ELSE '/home/' || u.username END AS user_root
  FROM users u
),
labels AS (SELECT isolabel_ext, min(osm_id) AS osm FROM jurisdictions GROUP BY isolabel_ext),
jfolders AS (
  SELECT r.username, l.name AS jurisdiction_label, lb.osm AS jurisdiction_osmid, l.path AS jpath
  FROM listing l JOIN roots r ON l.parent = r.user_root JOIN labels lb ON lb.isolabel_ext = l.name
  WHERE l.isdir
),
packs AS (
  SELECT j.username, j.jurisdiction_label, j.jurisdiction_osmid, l.path AS pack_path,
         TRY_CAST(substr(l.name, 4) AS BIGINT) AS pack_id
  FROM listing l JOIN jfolders j ON l.parent = j.jpath
  WHERE l.isdir AND regexp_full_match(l.name, '_pk[0-9]+')
)"""

INVENTORY = USERS_AND_PACKS + r""",
inv_all AS (
  SELECT p.username, p.jurisdiction_label, p.jurisdiction_osmid, p.pack_id, 'std' AS ctype,
         p.pack_path AS fpath, l.name AS fname, l.isdir, l.size, l.modification,
         l.sha256, l.content_len, l.content
  FROM listing l JOIN packs p ON l.parent = p.pack_path
  WHERE NOT l.isdir
  UNION ALL
  SELECT p.username, p.jurisdiction_label, p.jurisdiction_osmid, p.pack_id, s.name AS ctype,
         s.path AS fpath, l.name AS fname, l.isdir, l.size, l.modification,
         l.sha256, l.content_len, l.content
  FROM packs p JOIN listing s ON s.parent = p.pack_path AND s.isdir
       JOIN listing l ON l.parent = s.path
),
inventory AS (
  SELECT * FROM inv_all WHERE fname NOT IN ('sha256sum.txt', 'README.md', 'README.txt')
),
classified AS (
  SELECT *, coalesce(lower(ext) IN ('zip','gz','rar','geojson','json','csv','dwg','pdf','pbf','kmz'), false)
            AS is_validext
  FROM (SELECT *, nullif(regexp_extract(fname, '\.([^./]+)$', 1), '') AS ext FROM inventory)
)"""

MANIFESTS = r"""
mlines AS (
  SELECT refpath, regexp_replace(line, '\r$', '') AS line
  FROM (SELECT parent AS refpath, unnest(string_split(decode(content), chr(10))) AS line
        FROM listing WHERE name = 'sha256sum.txt' AND NOT isdir)
),
mparsed AS (
  SELECT refpath,
         regexp_extract(line, '(?s)^(\S+)(\s+\*?)(.*)$', 1) AS hash,
         regexp_extract(line, '(?s)^(\S+)(\s+\*?)(.*)$', 2) AS sep,
         regexp_extract(line, '(?s)^(\S+)(\s+\*?)(.*)$', 3) AS file
  FROM mlines
  WHERE line <> '' AND NOT regexp_matches(line, '^\s') AND regexp_matches(line, '(?s)^(\S+)(\s+\*?)(.*)$')
),
manifest AS (
  SELECT DISTINCT refpath, file, hash,
         CASE WHEN contains(sep, '*') THEN 'sha256sum-bin' ELSE 'sha256sum-text' END AS hashtype
  FROM mparsed WHERE file <> ''
),
digests AS (
  SELECT refpath, file, count(DISTINCT hash) AS n_hashes, min(hash) AS hash, min(hashtype) AS hashtype
  FROM manifest GROUP BY refpath, file
)"""

VALIDATED = INVENTORY + "," + MANIFESTS + r""",
auth AS (SELECT DISTINCT pack_id, user_resp FROM donated_packs),
vbase AS (
  SELECT c.*,
         EXISTS (SELECT 1 FROM auth a WHERE a.pack_id = c.pack_id AND a.user_resp = c.username) AS authorised,
         d.hash AS dhash, d.hashtype AS dtype
  FROM classified c LEFT JOIN digests d
       ON d.refpath = c.fpath AND d.file = c.fname AND d.n_hashes = 1
),
validated AS (
  SELECT *, is_validext AND authorised AND dhash IS NOT NULL AS is_valid,
         CASE WHEN authorised THEN dhash END AS hash,
         CASE WHEN authorised THEN dtype END AS hashtype,
         nullif(concat(CASE WHEN NOT is_validext THEN '#ER01: file extension unknown; ' ELSE '' END,
                       CASE WHEN NOT authorised THEN '#ER03: user not authorized or not select for this pack; ' ELSE '' END,
                       CASE WHEN authorised AND dhash IS NULL THEN '#ER04: hash not generated; ' ELSE '' END), '')
           AS is_valid_err
  FROM vbase
)"""

FRESH_VALIDATED = INVENTORY + r""",
auth AS (SELECT DISTINCT pack_id, user_resp FROM donated_packs),
fbase AS (
  SELECT c.*,
         EXISTS (SELECT 1 FROM auth a WHERE a.pack_id = c.pack_id AND a.user_resp = c.username) AS authorised,
         CASE WHEN NOT isdir THEN sha256 END AS dhash,
         CASE WHEN NOT isdir THEN 'sha256sum-bin' END AS dtype
  FROM classified c
),
fresh AS (
  SELECT *, is_validext AND authorised AND dhash IS NOT NULL AS is_valid,
         CASE WHEN authorised THEN dhash END AS hash,
         CASE WHEN authorised THEN dtype END AS hashtype
  FROM fbase
)"""

SCAN_UPLOAD_TREE_SQL = "WITH " + CURRENT_LISTING + """
SELECT path, parent, name, isdir, size, modification, listed_at FROM listing"""

VALID_USERS_SQL = "WITH " + USERS_AND_PACKS + "\nSELECT username FROM users"

RESOLVE_USER_ROOTS_SQL = "WITH " + USERS_AND_PACKS + "\nSELECT username, user_root FROM roots"

DISCOVER_PACKS_SQL = "WITH " + USERS_AND_PACKS + """
SELECT username, jurisdiction_label, jurisdiction_osmid, pack_path, pack_id FROM packs"""

INVENTORY_FILES_SQL = "WITH " + INVENTORY + """
SELECT username, jurisdiction_label, jurisdiction_osmid, pack_id, ctype, fpath, fname, isdir, size,
       modification FROM inventory"""

CLASSIFY_EXTENSIONS_SQL = "WITH " + INVENTORY + """
SELECT username, pack_id, ctype, fpath, fname, isdir, ext, is_validext,
       CASE WHEN NOT is_validext THEN '#ER01: file extension unknown; ' END AS is_valid_err
FROM classified"""

NUMBER_FILES_SQL = "WITH " + INVENTORY + """
SELECT username, pack_id, ctype, fpath, fname,
       CAST(row_number() OVER (PARTITION BY username ORDER BY pack_id, ctype, fname, fpath) AS INTEGER) AS fid
FROM inventory"""

HASH_FILES_SQL = "WITH " + INVENTORY + """
SELECT fpath, fname, content_len AS size, sha256 AS hash FROM inventory WHERE NOT isdir"""

READ_CHECKSUM_MANIFESTS_SQL = "WITH " + CURRENT_LISTING + "," + MANIFESTS + """
SELECT refpath, file, hash, hashtype FROM manifest"""

VALIDATE_FILES_SQL = "WITH " + VALIDATED + """
SELECT username, pack_id, ctype, fpath, fname, ext, is_valid, hash, hashtype, is_valid_err FROM validated"""

FILE_REPORT_STEP1_SQL = "WITH " + INVENTORY + """
SELECT pack_id, ctype,
       CAST(row_number() OVER (ORDER BY pack_id, ctype, fname, fpath) AS INTEGER) AS fid,
       fname, fpath, ext, is_validext AS is_valid,
       CASE WHEN NOT is_validext THEN '#ER01: file extension unknown; ' END AS is_valid_err
FROM classified WHERE username = lower('tavrelo')"""

FILE_REPORT_STEP2_SQL = "WITH " + VALIDATED + """
SELECT pack_id, ctype,
       CAST(row_number() OVER (ORDER BY pack_id, ctype, fname, fpath) AS INTEGER) AS fid,
       fname, fpath, ext, is_valid, hash, hashtype, is_valid_err
FROM validated WHERE username = lower('tavrelo')"""

PACK_REPORT_SQL = "WITH " + USERS_AND_PACKS + """
SELECT p.username, p.jurisdiction_label, p.jurisdiction_osmid, p.pack_path, p.pack_id,
       r.donor_id, r.user_resp, r.accepted_date
FROM packs p JOIN (SELECT DISTINCT pack_id, donor_id, user_resp, accepted_date FROM donated_packs) r
     ON r.pack_id = p.pack_id"""

USER_RECONCILE_REPORT_SQL = "WITH " + CURRENT_LISTING + r""",
folders AS (SELECT DISTINCT name FROM listing WHERE isdir AND parent = '/home'),
accts AS (SELECT DISTINCT username AS name FROM accounts)
SELECT true AS is_valid, name, '' AS message FROM folders WHERE name IN (SELECT name FROM accts)
UNION ALL
SELECT false, name, 'no auth_user for filesys_user /home/' || name FROM folders
WHERE name NOT IN (SELECT name FROM accts)
UNION ALL
SELECT false, name, 'no filesys_user for auth_user ' || name FROM accts
WHERE name NOT IN (SELECT name FROM folders)"""

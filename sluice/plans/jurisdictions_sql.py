"""Reference SQL (DuckDB dialect) stating what the jurisdiction jobs return.

Hierarchy walks are recursive common-table expressions here, an
independent formulation of the iterative joins the Spark jobs use.
"""

from sluice.plans.intake_sql import VALIDATED

EXTRACTED = r"""
t AS (SELECT DISTINCT subject, predicate, object, lang FROM kg_triples),
items AS (
  SELECT DISTINCT t.subject AS item, c.code AS country, c.local_prop
  FROM t JOIN kg_countries c ON t.predicate = 'P17' AND ends_with(t.object, '/' || c.country_wd_id)
),
codes AS (SELECT DISTINCT subject AS item, object AS code FROM t WHERE predicate = 'P300'),
en AS (SELECT DISTINCT subject AS item, object AS label_en FROM t WHERE predicate = 'label' AND lang = 'en'),
es AS (SELECT DISTINCT subject AS item, object AS label_es FROM t WHERE predicate = 'label' AND lang = 'es'),
extracted AS (
  SELECT i.country, c.code, i.item, e.label_en, s.label_es,
         CASE WHEN i.local_prop IS NULL THEN ''
              ELSE (SELECT min(object) FROM t WHERE t.subject = i.item AND t.predicate = i.local_prop) END AS local_id,
         TRY_CAST((SELECT min(object) FROM t WHERE t.subject = i.item AND t.predicate = 'P402') AS BIGINT) AS osmid_min,
         (SELECT min(object) FROM t WHERE t.subject = i.item AND t.predicate = 'P473') AS ldc
  FROM items i JOIN codes c ON c.item = i.item JOIN en e ON e.item = i.item JOIN es s ON s.item = i.item
)"""

CONFORMED = EXTRACTED + r""",
conformed AS (
  SELECT coalesce(x.osmid_min, -x.wd) AS osm_id, c.jurisd_base_id,
         coalesce(TRY_CAST(x.local_id AS BIGINT), x.wd) AS jurisd_local_id,
         coalesce(x.label_es, x.label_en) AS name, c.abbrev AS parent_abbrev,
         regexp_replace(x.code, '^[A-Z]{2}-', '') AS abbrev, x.wd AS wikidata_id,
         lower(regexp_replace(x.code, '^[A-Z]{2}-', '')) AS lexlabel, x.code AS isolabel_ext,
         TRY_CAST(replace(x.ldc, '+', '') AS INTEGER) AS ddd, NULL::VARCHAR AS info, 4 AS admin_level,
         c.osm_id AS parent_id, x.label_en AS name_en
  FROM (SELECT *, TRY_CAST(regexp_extract(item, '.*/Q([0-9]+)', 1) AS BIGINT) AS wd FROM extracted) x
       JOIN jurisdictions c ON c.admin_level = 2 AND c.abbrev = x.country
),
one_per_osm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY osm_id
      ORDER BY isolabel_ext NULLS FIRST, wikidata_id NULLS FIRST, jurisd_base_id NULLS FIRST,
               jurisd_local_id NULLS FIRST, name NULLS FIRST, parent_abbrev NULLS FIRST, abbrev NULLS FIRST,
               lexlabel NULLS FIRST, ddd NULLS FIRST, info NULLS FIRST, admin_level NULLS FIRST,
               parent_id NULLS FIRST, name_en NULLS FIRST) AS rn
    FROM conformed)
  WHERE rn = 1
),
new_rows AS (SELECT * FROM one_per_osm WHERE osm_id NOT IN (SELECT osm_id FROM jurisdictions))"""

WALK = r"""
walk(osm_id, seq, cur, status, rep) AS (
  SELECT osm_id, [osm_id], parent_id, CASE WHEN parent_id IS NULL THEN 'ok' END, NULL::BIGINT FROM jurisdictions
  UNION ALL
  SELECT w.osm_id,
         CASE WHEN p.osm_id IS NOT NULL AND NOT list_contains(w.seq, p.osm_id) THEN list_append(w.seq, p.osm_id)
              ELSE w.seq END,
         p.parent_id,
         CASE WHEN p.osm_id IS NULL THEN 'orphan' WHEN list_contains(w.seq, p.osm_id) THEN 'cycle'
              WHEN p.parent_id IS NULL THEN 'ok' END,
         CASE WHEN list_contains(w.seq, p.osm_id) THEN p.osm_id END
  FROM walk w LEFT JOIN jurisdictions p ON p.osm_id = w.cur
  WHERE w.status IS NULL
),
walked AS (SELECT osm_id, seq, status, rep FROM walk WHERE status IS NOT NULL)"""

EXTRACT_SUBDIVISIONS_SQL = "WITH " + EXTRACTED + "\nSELECT * FROM extracted"

CONFORM_SUBDIVISIONS_SQL = "WITH " + CONFORMED + "\nSELECT * FROM conformed"

SUBDIVISION_DIFF_SQL = "WITH " + CONFORMED + r"""
SELECT o.osm_id, o.isolabel_ext,
       CASE WHEN j.osm_id IS NULL THEN 'new'
            WHEN len(ch) = 0 THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN j.osm_id IS NULL THEN []::VARCHAR[] ELSE ch END AS changed_fields
FROM (SELECT o.*, j.osm_id AS jid,
             list_filter(['ddd', 'isolabel_ext', 'jurisd_local_id', 'name', 'name_en'], lambda f:
               (f = 'ddd' AND o.ddd IS DISTINCT FROM j.ddd) OR
               (f = 'isolabel_ext' AND o.isolabel_ext IS DISTINCT FROM j.isolabel_ext) OR
               (f = 'jurisd_local_id' AND o.jurisd_local_id IS DISTINCT FROM j.jurisd_local_id) OR
               (f = 'name' AND o.name IS DISTINCT FROM j.name) OR
               (f = 'name_en' AND o.name_en IS DISTINCT FROM j.name_en)) AS ch
      FROM one_per_osm o LEFT JOIN jurisdictions j ON j.osm_id = o.osm_id) o
     LEFT JOIN jurisdictions j ON j.osm_id = o.osm_id"""

SUBDIVISION_CONFLICTS_SQL = "WITH " + CONFORMED + r"""
SELECT 'osm_id' AS kind, CAST(osm_id AS VARCHAR) AS value, count(*) AS n_rows,
       list_sort(list_distinct(list(wikidata_id))) AS items
FROM conformed GROUP BY osm_id HAVING count(*) >= 2
UNION ALL
SELECT 'isolabel_ext', isolabel_ext, count(*), list_sort(list_distinct(list(wikidata_id)))
FROM conformed GROUP BY isolabel_ext HAVING count(*) >= 2"""

JURISDICTION_LOAD_SQL = "WITH " + CONFORMED + r"""
SELECT * FROM jurisdictions
UNION ALL
SELECT osm_id, jurisd_base_id, jurisd_local_id, name, parent_abbrev, abbrev, wikidata_id, lexlabel,
       isolabel_ext, ddd, info, admin_level, parent_id, name_en FROM new_rows"""

SUBDIVISION_EXTRACT_COUNTS_SQL = "WITH " + CONFORMED + r"""
SELECT k.code,
       (SELECT count(*) FROM extracted e WHERE e.country = k.code) AS n_extracted,
       (SELECT count(*) FROM conformed c WHERE c.parent_abbrev = k.code) AS n_conformed,
       (SELECT count(*) FROM conformed c WHERE c.parent_abbrev = k.code AND c.osm_id < 0) AS n_negative_osm,
       (SELECT count(*) FROM new_rows n WHERE n.parent_abbrev = k.code) AS n_new
FROM kg_countries k"""

JURISDICTION_ANCESTRY_PATHS_SQL = "WITH RECURSIVE " + WALK + r"""
SELECT osm_id, status,
       CASE WHEN status <> 'cycle' THEN list_reverse(seq)[1] END AS root_osm_id,
       CASE WHEN status <> 'cycle' THEN CAST(len(seq) - 1 AS INTEGER) END AS depth,
       CASE WHEN status <> 'cycle' THEN list_reverse(seq) END AS path
FROM walked"""

JURISDICTION_INTEGRITY_CHECK_SQL = "WITH RECURSIVE " + WALK + r"""
SELECT c.osm_id, 'orphan' AS problem, CAST(c.parent_id AS VARCHAR) AS detail FROM jurisdictions c
WHERE c.parent_id IS NOT NULL AND c.parent_id NOT IN (SELECT osm_id FROM jurisdictions)
UNION ALL
SELECT osm_id, 'cycle', NULL FROM walked WHERE status = 'cycle' AND rep = osm_id
UNION ALL
SELECT c.osm_id, 'duplicate_label', c.isolabel_ext FROM jurisdictions c
WHERE (SELECT count(*) FROM jurisdictions d WHERE d.isolabel_ext = c.isolabel_ext) > 1
UNION ALL
SELECT c.osm_id, 'level_order', CAST(c.parent_id AS VARCHAR) FROM jurisdictions c JOIN jurisdictions p ON p.osm_id = c.parent_id
WHERE p.admin_level >= c.admin_level
UNION ALL
SELECT c.osm_id, 'label_prefix', CAST(c.parent_id AS VARCHAR) FROM jurisdictions c JOIN jurisdictions p ON p.osm_id = c.parent_id
WHERE NOT starts_with(c.isolabel_ext, p.isolabel_ext || '-')"""

# A row belongs to a country's subtree if the way up from it meets that country.
JURISDICTION_SUBTREE_REPORT_SQL = "WITH RECURSIVE " + WALK + r""",
above AS (SELECT osm_id, unnest(seq) AS ancestor FROM walked)
SELECT isolabel_ext, osm_id, abbrev, name, name_en, parent_id, lexlabel, wikidata_id, jurisd_base_id,
       jurisd_local_id, admin_level
FROM jurisdictions j
WHERE EXISTS (SELECT 1 FROM above a JOIN jurisdictions c ON c.osm_id = a.ancestor JOIN kg_countries k ON k.code = c.abbrev
              WHERE a.osm_id = j.osm_id AND c.admin_level = 2)"""

JURISDICTION_ROLLUP_VOLUME_SQL = "WITH RECURSIVE " + VALIDATED + "," + WALK + r""",
own AS (
  SELECT jurisdiction_osmid AS osm_id, count(*) AS own_files, count(*) FILTER (WHERE is_valid) AS own_valid,
         sum(size) AS own_bytes
  FROM validated WHERE NOT isdir GROUP BY jurisdiction_osmid
),
reach AS (SELECT osm_id AS src, unnest(seq) AS osm_id FROM walked),
totals AS (
  SELECT r.osm_id, sum(o.own_files) AS tf, sum(o.own_valid) AS tv, sum(o.own_bytes) AS tb
  FROM reach r JOIN own o ON o.osm_id = r.src GROUP BY r.osm_id
)
SELECT j.osm_id, coalesce(o.own_files, 0), coalesce(o.own_valid, 0), coalesce(o.own_bytes, 0),
       coalesce(t.tf, 0), coalesce(t.tv, 0), coalesce(t.tb, 0)
FROM jurisdictions j LEFT JOIN own o ON o.osm_id = j.osm_id LEFT JOIN totals t ON t.osm_id = j.osm_id"""

KG_ITEM_COVERAGE_SQL = "WITH " + EXTRACTED + r"""
SELECT k.code,
       (SELECT count(DISTINCT item) FROM items i WHERE i.country = k.code) AS n_items,
       (SELECT count(DISTINCT i.item) FROM items i WHERE i.country = k.code
          AND i.item IN (SELECT subject FROM t WHERE predicate = 'P300')) AS n_with_code,
       (SELECT count(DISTINCT i.item) FROM items i WHERE i.country = k.code
          AND i.item IN (SELECT subject FROM t WHERE predicate = 'label' AND lang = 'en')) AS n_with_en,
       (SELECT count(DISTINCT i.item) FROM items i WHERE i.country = k.code
          AND i.item IN (SELECT subject FROM t WHERE predicate = 'label' AND lang = 'es')) AS n_with_es,
       (SELECT count(DISTINCT i.item) FROM items i WHERE i.country = k.code
          AND i.item IN (SELECT subject FROM t WHERE predicate = 'P402' AND regexp_full_match(object, '[0-9]+'))) AS n_with_osm,
       (SELECT count(DISTINCT item) FROM extracted e WHERE e.country = k.code) AS n_extracted
FROM kg_countries k"""

KG_LABEL_ISSUES_SQL = "WITH " + EXTRACTED + r""",
its AS (SELECT DISTINCT item FROM items),
tl AS (SELECT t.* FROM t JOIN its ON its.item = t.subject)
SELECT DISTINCT subject AS item, 'padded_label' AS issue, lang AS detail FROM tl
WHERE predicate = 'label' AND regexp_replace(object, '^\s+|\s+$', '', 'g') <> object
UNION
SELECT subject, 'several_labels', lang FROM tl WHERE predicate = 'label' AND lang IN ('en', 'es')
GROUP BY subject, lang HAVING count(DISTINCT object) > 1
UNION
SELECT item, 'no_code', NULL FROM its WHERE item NOT IN (SELECT subject FROM tl WHERE predicate = 'P300')
UNION
SELECT a.subject, 'shared_code', a.object FROM tl a JOIN tl b
  ON a.predicate = 'P300' AND b.predicate = 'P300' AND a.object = b.object AND a.subject <> b.subject"""

ORIGIN_CATALOG_BY_COUNTRY_SQL = "WITH RECURSIVE " + WALK + r""",
firstc AS (
  SELECT w.osm_id, arg_min(j.abbrev, s.pos) AS country
  FROM walked w, unnest(w.seq) WITH ORDINALITY AS s(node, pos)
       JOIN jurisdictions j ON j.osm_id = s.node AND j.admin_level = 2
  GROUP BY w.osm_id
)
SELECT f.country, count(*) AS n_origins, count(*) FILTER (WHERE o.is_open) AS n_open,
       count(*) FILTER (WHERE o.is_open AND o.is_valid) AS n_open_valid,
       count(*) FILTER (WHERE NOT o.is_open) AS n_closed
FROM origins o LEFT JOIN firstc f ON f.osm_id = o.jurisd_osm_id
GROUP BY f.country"""

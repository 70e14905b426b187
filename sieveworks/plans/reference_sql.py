"""Reference SQL for queries whose result SQL can state exactly.

Each constant is plain SQL over the stored tables registered as views under
their own names (DuckDB dialect).  The test suite runs them next to the
DataFrame queries and compares the results row for row.
"""

VALID_LISTINGS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY segment, id ORDER BY seq) AS rn FROM listings
)
SELECT id, first_seen, title, price, price_mq, rooms, area, url, geo_id, segment, seq
FROM ranked
WHERE rn = 1 AND price_mq > 0 AND NOT isnan(price_mq) AND geo_id IS NOT NULL
  AND NOT starts_with(geo_id, 'ERROR')
  AND geo_id NOT IN ('PENDING', 'TIMEOUT', 'N/A', 'TIMEOUT_OR_PARSE_FAIL', 'CHALLENGE_BLOCKED',
                     'CRITICAL_WORKER_ERROR')
"""

ZONE_MEDIANS_SQL = f"""
WITH valid AS ({VALID_LISTINGS_SQL})
SELECT geo_id, median(price_mq) AS premium_median_mq, count(*) AS premium_count
FROM valid WHERE segment = 'premium' GROUP BY geo_id
"""

ZONE_STATS_SQL = f"""
WITH valid AS ({VALID_LISTINGS_SQL})
SELECT geo_id, median(price_mq) AS flipping_median_mq, count(*) AS zone_density
FROM valid WHERE segment = 'flipping' GROUP BY geo_id
"""

DEAL_ANALYSIS_SQL = f"""
WITH valid AS ({VALID_LISTINGS_SQL}),
pm AS (SELECT geo_id, median(price_mq) AS premium_median_mq FROM valid WHERE segment = 'premium' GROUP BY geo_id),
fm AS (SELECT geo_id, median(price_mq) AS flipping_median_mq, count(*) AS zone_density
       FROM valid WHERE segment = 'flipping' GROUP BY geo_id),
cand AS (
  SELECT v.*, pm.premium_median_mq, fm.flipping_median_mq, fm.zone_density
  FROM valid v JOIN pm USING (geo_id) LEFT JOIN fm USING (geo_id)
  WHERE v.segment = 'flipping' AND v.id NOT IN (SELECT id FROM deal_history)
),
m AS (
  SELECT *, premium_median_mq * area AS estimated_resale_value,
         price + 1000.0 * area AS total_investment
  FROM cand
),
d AS (
  SELECT *, estimated_resale_value - total_investment AS potential_profit,
         CASE WHEN flipping_median_mq IS NULL OR flipping_median_mq <= 0 THEN 0.0
              ELSE floor(((price_mq - flipping_median_mq) / flipping_median_mq * 100.0) * 100.0 + 0.5) / 100.0
         END AS deviation_pct
  FROM m
)
SELECT id, title, price, price_mq, area, geo_id, url, premium_median_mq, flipping_median_mq, zone_density,
       estimated_resale_value, total_investment, potential_profit, deviation_pct,
       CASE WHEN total_investment = 0 THEN 0.0 ELSE potential_profit / total_investment * 100.0 END AS roi_pct,
       (potential_profit >= 40000 AND zone_density >= 2 AND area >= 40 AND premium_median_mq <= 12000
        AND deviation_pct <= 0) AS is_deal
FROM d
"""

PROVINCE_SEGMENT_STATS_SQL = f"""
WITH valid AS ({VALID_LISTINGS_SQL})
SELECT coalesce(string_split(geo_id, '-')[4], 'Unknown') AS province, segment, count(*) AS listings,
       median(price_mq) AS median_price_mq, avg(area) AS mean_area, sum(price)::BIGINT AS total_price
FROM valid GROUP BY 1, 2
"""

CATALOG_CATEGORY_COUNTS_SQL = """
SELECT category, count(DISTINCT id) AS products, count(*) AS rows,
       (category IN ('', 'Nessuna', 'N/A') OR starts_with(category, 'Unknown_ID_')) AS missing
FROM catalog GROUP BY category
"""

FOOD_POOLS_SQL = """
SELECT scenario_id, name, category, price_per_kg,
       CASE WHEN contains(category, 'Olio') OR contains(category, 'Condimenti') THEN 0.05 ELSE 0.5 END AS cap_kg,
       energy * 10 AS energy, fat * 10 AS fat, carbohydrate * 10 AS carbohydrate, protein * 10 AS protein,
       fibre * 10 AS fibre, sugar * 10 AS sugar, salt * 10 AS salt
FROM (SELECT DISTINCT scenario_id, name, price_per_kg, category, energy, fat, carbohydrate, protein, fibre,
             sugar, salt FROM foods)
WHERE scenario_id IS NOT NULL AND name IS NOT NULL AND price_per_kg IS NOT NULL AND category IS NOT NULL
  AND energy IS NOT NULL AND fat IS NOT NULL AND carbohydrate IS NOT NULL AND protein IS NOT NULL
  AND fibre IS NOT NULL AND sugar IS NOT NULL AND salt IS NOT NULL AND price_per_kg > 0
  AND NOT (isnan(price_per_kg) OR isnan(energy) OR isnan(fat) OR isnan(carbohydrate) OR isnan(protein)
           OR isnan(fibre) OR isnan(sugar) OR isnan(salt))
"""

CONSTRAINT_COVERAGE_SQL = f"""
WITH pools AS ({FOOD_POOLS_SQL}),
rows AS (SELECT DISTINCT scenario_id, kind, name FROM diet_constraints WHERE kind IN ('category', 'group')),
members AS (
  SELECT DISTINCT scenario_id, kind, name, CASE WHEN kind = 'category' THEN name ELSE m END AS member
  FROM (SELECT scenario_id, kind, name, unnest(CASE WHEN kind = 'group' THEN coalesce(categories, [])
                                                    ELSE [NULL] END) AS m
        FROM (SELECT DISTINCT scenario_id, kind, name, categories FROM diet_constraints
              WHERE kind IN ('category', 'group')))
),
counted AS (
  SELECT r.scenario_id, r.kind, r.name,
         (SELECT count(*) FROM pools p WHERE p.scenario_id = r.scenario_id
            AND p.category IN (SELECT member FROM members x
                               WHERE x.scenario_id = r.scenario_id AND x.kind = r.kind AND x.name = r.name))
           AS foods,
         (SELECT count(*) FROM pools p WHERE p.scenario_id = r.scenario_id) AS pool_size
  FROM rows r
)
SELECT scenario_id, kind, name, foods, pool_size, foods > 0 AS applied FROM counted
"""

ENRICH_GEO_SQL = """
WITH g AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY requested_at DESC, status ASC NULLS LAST,
         body DESC NULLS LAST, content_type DESC NULLS LAST, error DESC NULLS LAST) AS rn
  FROM responses WHERE source = 'geo'
)
SELECT key AS listing_id,
  CASE
    WHEN status IS NULL THEN CASE WHEN starts_with(coalesce(error, ''), 'WorkerError')
                                  THEN 'CRITICAL_WORKER_ERROR' ELSE 'TIMEOUT_OR_PARSE_FAIL' END
    WHEN status <> 200 THEN 'ERROR_' || status::VARCHAR
    WHEN contains(lower(coalesce(content_type, '')), 'application/json')
         AND (CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END)
      THEN coalesce(json_extract_string(body, '$.geoLocationId'), 'N/A')
    WHEN contains(lower(coalesce(content_type, '')), 'application/json') THEN 'TIMEOUT_OR_PARSE_FAIL'
    ELSE 'CHALLENGE_BLOCKED'
  END AS geo_id,
  requested_at
FROM g WHERE rn = 1
"""

TYPED_CATALOG_SQL = """
WITH t AS (
  SELECT *, trim(price_per_kg) AS p0, trim(saturated_fat) AS n1, trim(sugar) AS n2, trim(fat) AS n3,
         trim(carbohydrate) AS n4, trim(energy) AS n5, trim(protein) AS n6, trim(fibre) AS n7, trim(salt) AS n8
  FROM catalog
)
SELECT line_no, id, name,
  TRY_CAST(CASE WHEN contains(p0, ',') THEN replace(replace(p0, '.', ''), ',', '.') ELSE p0 END AS DOUBLE)
    AS price_per_kg,
  category, url,
  TRY_CAST(CASE WHEN contains(n1, ',') THEN replace(replace(n1, '.', ''), ',', '.') ELSE n1 END AS DOUBLE)
    AS saturated_fat,
  TRY_CAST(CASE WHEN contains(n2, ',') THEN replace(replace(n2, '.', ''), ',', '.') ELSE n2 END AS DOUBLE)
    AS sugar,
  TRY_CAST(CASE WHEN contains(n3, ',') THEN replace(replace(n3, '.', ''), ',', '.') ELSE n3 END AS DOUBLE)
    AS fat,
  TRY_CAST(CASE WHEN contains(n4, ',') THEN replace(replace(n4, '.', ''), ',', '.') ELSE n4 END AS DOUBLE)
    AS carbohydrate,
  TRY_CAST(CASE WHEN contains(n5, ',') THEN replace(replace(n5, '.', ''), ',', '.') ELSE n5 END AS DOUBLE)
    AS energy,
  TRY_CAST(CASE WHEN contains(n6, ',') THEN replace(replace(n6, '.', ''), ',', '.') ELSE n6 END AS DOUBLE)
    AS protein,
  TRY_CAST(CASE WHEN contains(n7, ',') THEN replace(replace(n7, '.', ''), ',', '.') ELSE n7 END AS DOUBLE)
    AS fibre,
  TRY_CAST(CASE WHEN contains(n8, ',') THEN replace(replace(n8, '.', ''), ',', '.') ELSE n8 END AS DOUBLE)
    AS salt
FROM t
"""

FIRST_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn FROM ({TYPED_CATALOG_SQL})
) WHERE rn = 1
"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH p AS ({FIRST_PRODUCTS_SQL})
SELECT trim(split_part(category, ' -> ', 1)) AS top_category, count(*) AS products,
       min(price_per_kg) AS min_price, median(price_per_kg) AS median_price, max(price_per_kg) AS max_price
FROM p
WHERE category NOT IN ('', 'Nessuna', 'N/A') AND NOT starts_with(category, 'Unknown_ID_')
  AND price_per_kg IS NOT NULL
GROUP BY 1
"""

CHEAPEST_PROTEIN_SQL = f"""
WITH p AS ({FIRST_PRODUCTS_SQL}),
s AS (
  SELECT trim(split_part(category, ' -> ', 1)) AS top_category, id, name,
         protein * 10.0 / price_per_kg AS protein_per_euro
  FROM p
  WHERE price_per_kg > 0 AND protein IS NOT NULL
    AND category NOT IN ('', 'Nessuna', 'N/A') AND NOT starts_with(category, 'Unknown_ID_')
),
r AS (SELECT *, row_number() OVER (PARTITION BY top_category ORDER BY protein_per_euro DESC, id) AS rank FROM s)
SELECT top_category, rank::INTEGER AS rank, id, name, protein_per_euro FROM r WHERE rank <= 10
"""

TOP_DEALS_SQL = f"""
WITH a AS ({DEAL_ANALYSIS_SQL}),
src AS (SELECT * FROM a WHERE is_deal OR NOT EXISTS (SELECT 1 FROM a WHERE is_deal)),
r AS (
  SELECT row_number() OVER (ORDER BY potential_profit DESC, id) AS rank, id,
         CASE WHEN length(title) > 35 THEN left(title, 35) || '…' ELSE title END AS label, potential_profit
  FROM src
)
SELECT rank::INTEGER AS rank, id, label, potential_profit FROM r WHERE rank <= 10
"""

NEAR_MISSES_SQL = f"""
WITH a AS ({DEAL_ANALYSIS_SQL}),
pool AS (
  SELECT * FROM a
  WHERE zone_density >= 2 AND area >= 40 AND premium_median_mq <= 12000
    AND NOT EXISTS (SELECT 1 FROM a WHERE is_deal)
),
r AS (SELECT row_number() OVER (ORDER BY potential_profit DESC, id) AS rank, * FROM pool)
SELECT rank::INTEGER AS rank, id, title, geo_id, area, price, premium_median_mq, zone_density, potential_profit,
       deviation_pct
FROM r WHERE rank <= 3
"""

DEAL_ROI_RANKING_SQL = f"""
WITH a AS ({DEAL_ANALYSIS_SQL}),
d AS (SELECT coalesce(string_split(geo_id, '-')[4], 'Unknown') AS province, * FROM a WHERE is_deal),
r AS (SELECT row_number() OVER (PARTITION BY province ORDER BY roi_pct DESC, id) AS rank, * FROM d)
SELECT province, rank::INTEGER AS rank, id, roi_pct, potential_profit FROM r WHERE rank <= 5
"""

PRICE_AREA_POINTS_SQL = f"""
SELECT id, area, price, is_deal AS selected FROM ({DEAL_ANALYSIS_SQL})
"""

ZONE_REPORT_SQL = f"""
WITH valid AS ({VALID_LISTINGS_SQL}),
a AS ({DEAL_ANALYSIS_SQL}),
z AS (
  SELECT geo_id,
         count(*) FILTER (WHERE segment = 'premium') AS premium_count,
         median(price_mq) FILTER (WHERE segment = 'premium') AS premium_median_mq,
         count(*) FILTER (WHERE segment = 'flipping') AS flipping_count,
         median(price_mq) FILTER (WHERE segment = 'flipping') AS flipping_median_mq
  FROM valid GROUP BY geo_id
),
c AS (SELECT geo_id, count(*) AS candidates, count(*) FILTER (WHERE is_deal) AS deals FROM a GROUP BY geo_id)
SELECT z.geo_id, coalesce(string_split(z.geo_id, '-')[4], 'Unknown') AS province, premium_count,
       premium_median_mq, flipping_count, flipping_median_mq,
       coalesce(candidates, 0) AS candidates, coalesce(deals, 0) AS deals
FROM z LEFT JOIN c USING (geo_id)
"""

GEO_STATUS_COUNTS_SQL = f"""
WITH e AS ({ENRICH_GEO_SQL}),
o AS (
  SELECT CASE WHEN geo_id IN ('N/A', 'CHALLENGE_BLOCKED', 'TIMEOUT_OR_PARSE_FAIL', 'CRITICAL_WORKER_ERROR')
                   OR starts_with(geo_id, 'ERROR_') THEN geo_id ELSE 'zone' END AS outcome
  FROM e
)
SELECT outcome, count(*) AS lookups, count(*) / (SELECT count(*) FROM e) AS share FROM o GROUP BY outcome
"""

LATEST_PRODUCT_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY requested_at DESC, status ASC NULLS LAST,
         body DESC NULLS LAST, content_type DESC NULLS LAST, error DESC NULLS LAST) AS rn,
         count(DISTINCT (requested_at, status, content_type, body, error)) OVER (PARTITION BY key) AS attempts
  FROM responses WHERE source = 'product'
) WHERE rn = 1
"""

USABLE_DOCUMENT_SQL = """(CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN
  len(json_keys(body)) > 0 AND NOT list_contains(json_keys(body), 'error')
  AND coalesce(json_type(body, '$.displayableProduct') = 'OBJECT', false)
  ELSE false END)"""

PRODUCT_FETCH_STATUS_SQL = f"""
SELECT key AS code,
  CASE WHEN status IS NULL THEN 'TIMEOUT'
       WHEN status = 200 AND {USABLE_DOCUMENT_SQL} THEN 'SUCCESS'
       WHEN status = 200 THEN 'PARSE_FAILURE'
       WHEN status = 404 THEN 'NOT_FOUND'
       WHEN status = 429 THEN 'RATE_LIMITED'
       ELSE 'HTTP_ERROR' END AS status,
  status AS http_status, attempts::INTEGER AS attempts
FROM ({LATEST_PRODUCT_SQL})
"""

DEAD_LETTER_PRODUCTS_SQL = f"""
SELECT key AS code, requested_at, body FROM ({LATEST_PRODUCT_SQL})
WHERE status = 200 AND NOT coalesce({USABLE_DOCUMENT_SQL}, false)
"""

REPAIR_CLOZES_SQL = r"""
SELECT doc_id, para_no, generated_at,
  regexp_replace(cloze, '\{+c(\d+)::(.*?)\}+', '{{c\1::\2}}', 'g') AS cloze_out,
  coalesce(len(list_filter(regexp_extract_all(cloze, '\{+c\d+::.*?\}+'),
                           lambda x: NOT regexp_full_match(x, '\{\{c\d+::[^}]*\}\}'))), 0)::INTEGER AS repairs,
  coalesce(regexp_matches(regexp_replace(cloze, '\{+c(\d+)::(.*?)\}+', '{{c\1::\2}}', 'g'),
                          '\{\{c\d+::.*?\}\}'), false) AS valid
FROM (SELECT DISTINCT * FROM card_drafts)
"""

FIND_DEALS_SQL = f"""
WITH a AS ({DEAL_ANALYSIS_SQL}),
near AS (
  SELECT * FROM a
  WHERE zone_density >= 2 AND area >= 40 AND premium_median_mq <= 12000
    AND NOT EXISTS (SELECT 1 FROM a WHERE is_deal)
  ORDER BY potential_profit DESC, id LIMIT 3
)
SELECT id, title, price, price_mq, area, geo_id, url, premium_median_mq, flipping_median_mq, zone_density,
       estimated_resale_value, total_investment, potential_profit, deviation_pct, 'Arbitrage' AS label
FROM a WHERE is_deal
UNION ALL
SELECT id, title, price, price_mq, area, geo_id, url, premium_median_mq, flipping_median_mq, zone_density,
       estimated_resale_value, total_investment, potential_profit, deviation_pct,
       'Near-Miss / Best Available' AS label
FROM near
"""

PROFIT_MAP_SQL = """
WITH stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segment, id ORDER BY seq) AS rn FROM listings)
  WHERE rn = 1
),
zones AS (
  SELECT geo_id, median(CASE WHEN isnan(price_mq) THEN NULL ELSE price_mq END) AS median_mq
  FROM stored WHERE segment = 'premium' AND geo_id IS NOT NULL AND NOT starts_with(geo_id, 'ERROR')
  GROUP BY geo_id
),
valued AS (
  SELECT f.geo_id, z.median_mq * f.area - (f.price + 1000.0 * f.area) AS profit, z.median_mq
  FROM stored f JOIN zones z ON f.geo_id = z.geo_id WHERE f.segment = 'flipping'
),
kept AS (
  SELECT coalesce(string_split(geo_id, '-')[4], 'Unknown') AS code, profit
  FROM valued WHERE profit > 0 AND median_mq <= 12000
)
SELECT p.code, p.name, p.lat, p.lon, sum(k.profit) AS total_profit, count(*) AS listings
FROM kept k JOIN provinces p ON k.code = p.code
GROUP BY p.code, p.name, p.lat, p.lon
"""

DEVIATION_HISTOGRAM_SQL = f"""
WITH v AS (SELECT deviation_pct AS v FROM ({DEAL_ANALYSIS_SQL}) WHERE deviation_pct IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
grid AS (
  SELECT g.bin::INTEGER AS bin, lo, hi FROM b,
         range(1, CASE WHEN lo = hi THEN 2 ELSE 21 END) AS g(bin) WHERE n > 0
),
c AS (
  SELECT CASE WHEN lo = hi THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 20.0))::INTEGER + 1, 20) END AS bin,
         count(*) AS count
  FROM v, b GROUP BY 1
)
SELECT grid.bin, lo + (grid.bin - 1) * (hi - lo) / 20.0 AS lower,
       CASE WHEN lo = hi THEN lo ELSE lo + grid.bin * (hi - lo) / 20.0 END AS upper,
       coalesce(c.count, 0) AS count
FROM grid LEFT JOIN c USING (bin)
"""

MERGE_DEAL_HISTORY_SQL = f"""
WITH valid AS ({VALID_LISTINGS_SQL}),
a AS ({DEAL_ANALYSIS_SQL}),
stored AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY accepted_at) AS rn
                              FROM deal_history) WHERE rn = 1
)
SELECT id, first_seen, title, price, price_mq, rooms, area, url, geo_id, segment, seq, premium_median_mq,
       flipping_median_mq, zone_density, estimated_resale_value, total_investment, potential_profit,
       deviation_pct, accepted_at
FROM stored
UNION ALL
SELECT v.id, v.first_seen, v.title, v.price, v.price_mq, v.rooms, v.area, v.url, v.geo_id, v.segment, v.seq,
       a.premium_median_mq, a.flipping_median_mq, a.zone_density, a.estimated_resale_value, a.total_investment,
       a.potential_profit, a.deviation_pct,
       (SELECT max(accepted_at) FROM deal_history) + INTERVAL 1 DAY AS accepted_at
FROM a JOIN valid v ON v.id = a.id AND v.segment = 'flipping'
WHERE a.is_deal AND a.id NOT IN (SELECT id FROM stored)
"""

CATALOG_NUTRIENT_COVERAGE_SQL = f"""
WITH p AS ({FIRST_PRODUCTS_SQL})
SELECT CASE WHEN category IN ('', 'Nessuna', 'N/A') OR starts_with(category, 'Unknown_ID_') THEN category
            ELSE trim(split_part(category, ' -> ', 1)) END AS top_category,
       count(*) AS products,
       round(avg((saturated_fat IS NOT NULL)::DOUBLE), 4) AS saturated_fat_share,
       round(avg((sugar IS NOT NULL)::DOUBLE), 4) AS sugar_share,
       round(avg((fat IS NOT NULL)::DOUBLE), 4) AS fat_share,
       round(avg((carbohydrate IS NOT NULL)::DOUBLE), 4) AS carbohydrate_share,
       round(avg((energy IS NOT NULL)::DOUBLE), 4) AS energy_share,
       round(avg((protein IS NOT NULL)::DOUBLE), 4) AS protein_share,
       round(avg((fibre IS NOT NULL)::DOUBLE), 4) AS fibre_share,
       round(avg((salt IS NOT NULL)::DOUBLE), 4) AS salt_share
FROM p GROUP BY 1
"""

REPAIRABLE_ZONES_SQL = f"""
WITH stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segment, id ORDER BY seq) AS rn FROM listings)
  WHERE rn = 1
),
bad AS (
  SELECT * FROM stored
  WHERE geo_id IS NULL OR starts_with(geo_id, 'ERROR')
     OR geo_id IN ('PENDING', 'TIMEOUT', 'N/A', 'TIMEOUT_OR_PARSE_FAIL', 'CHALLENGE_BLOCKED',
                   'CRITICAL_WORKER_ERROR')
),
g AS ({ENRICH_GEO_SQL})
SELECT b.segment, b.id, b.geo_id AS stored_geo_id, g.geo_id AS resolved_geo_id, g.requested_at
FROM bad b JOIN g ON b.id = g.listing_id
WHERE g.geo_id IS NOT NULL AND NOT starts_with(g.geo_id, 'ERROR')
  AND g.geo_id NOT IN ('PENDING', 'TIMEOUT', 'N/A', 'TIMEOUT_OR_PARSE_FAIL', 'CHALLENGE_BLOCKED',
                       'CRITICAL_WORKER_ERROR')
"""

PRODUCT_FIELDS_SQL = f"""
WITH l AS ({LATEST_PRODUCT_SQL}),
d AS (
  SELECT key,
         json_extract_string(body, '$.displayableProduct.code') AS product_code,
         json_extract_string(body, '$.displayableProduct.description') AS name,
         json_extract_string(body, '$.displayableProduct.label') AS label,
         json_extract_string(body, '$.displayableProduct.menuItemPath[#-1]') AS last_menu
  FROM l WHERE status = 200 AND {USABLE_DOCUMENT_SQL}
),
p AS (
  SELECT *,
    regexp_extract(label, '(\\d+[.,]\\d+)\\s*€\\s*/\\s*(kg|l)', 1) AS per_kg,
    regexp_extract(label, '(\\d+[.,]\\d+)\\s*€\\s*/\\s*g', 1) AS per_g
  FROM d
)
SELECT key AS code, product_code, name, label,
  'https://spesa.bottega.example/commerce/nav/supermercato/store/prodotto/' || product_code || '/' AS url,
  TRY_CAST(last_menu AS BIGINT) AS last_menu_id,
  CASE WHEN coalesce(per_kg, '') <> ''
       THEN TRY_CAST(CASE WHEN contains(per_kg, ',') THEN replace(replace(per_kg, '.', ''), ',', '.') ELSE per_kg END
                     AS DOUBLE)
       ELSE TRY_CAST(CASE WHEN contains(per_g, ',') THEN replace(replace(per_g, '.', ''), ',', '.') ELSE per_g END
                     AS DOUBLE) * 1000 END AS price_per_kg
FROM p
"""

MAP_CATEGORIES_SQL = """
WITH RECURSIVE menu AS (
  SELECT body FROM site_documents WHERE kind = 'menu' ORDER BY fetched_at DESC, doc_id DESC LIMIT 1
),
lists AS (
  SELECT from_json(json_extract(body, '$.leftMenuItems'),
                   '[{"id":"BIGINT","label":"VARCHAR","parentMenuItemId":"BIGINT"}]') AS l FROM menu
),
raw AS (SELECT t.i AS pos, l[t.i] AS item FROM lists, range(1, len(l) + 1) t(i)),
last AS (
  SELECT item.id AS id, arg_max(struct_pack(label := item.label, parent := item.parentMenuItemId), pos) AS e
  FROM raw WHERE item.id IS NOT NULL GROUP BY 1
),
items AS (SELECT id, e.label AS label, e.parent AS parent FROM last),
walk(category_id, next_id, labels, visited, depth) AS (
  SELECT id, parent, [label], [id], 1 FROM items
  UNION ALL
  SELECT w.category_id, i.parent, list_append(w.labels, i.label), list_append(w.visited, i.id), w.depth + 1
  FROM walk w JOIN items i ON w.next_id = i.id
  WHERE NOT list_contains(w.visited, i.id)
),
deep AS (
  SELECT category_id, arg_max(struct_pack(next_id := next_id, labels := labels, visited := visited), depth) AS w
  FROM walk GROUP BY 1
),
paths AS (
  SELECT category_id, list_reverse(w.labels) AS labels,
         coalesce(list_contains(w.visited, w.next_id), false) AS cycle
  FROM deep
)
SELECT category_id,
  CASE WHEN (SELECT count(DISTINCT labels[1]) FROM paths) = 1 THEN array_to_string(labels[2:], ' -> ')
       ELSE array_to_string(labels, ' -> ') END AS path,
  labels[1] AS level_1, labels[2] AS level_2, labels[3] AS level_3, cycle
FROM paths
"""

PRODUCT_CATEGORIES_SQL = f"""
WITH f AS ({PRODUCT_FIELDS_SQL}), m AS ({MAP_CATEGORIES_SQL})
SELECT f.code,
  CASE WHEN f.last_menu_id IS NULL THEN 'N/A'
       WHEN m.path IS NULL THEN 'Unknown_ID_' || f.last_menu_id::VARCHAR
       ELSE m.path END AS category
FROM f LEFT JOIN m ON f.last_menu_id = m.category_id
"""

CATEGORY_LINKS_SQL = r"""
WITH g AS (SELECT section, section_rank, html FROM result_pages WHERE site = 'grocery'),
tiles AS (
  SELECT section, section_rank,
         unnest(regexp_extract_all(html,
           '(?is)<div\b[^>]*\sclass\s*=\s*"(?:[^"]*\s)?product(?:\s[^"]*)?"[^>]*>(.*?)</div\s*>', 1)) AS tile
  FROM g
),
heads AS (
  SELECT section, section_rank, unnest(regexp_extract_all(tile, '(?is)<h3\b[^>]*>(.*?)</h3\s*>', 1)) AS h3
  FROM tiles
),
anchors AS (
  SELECT section, section_rank,
         unnest(regexp_extract_all(h3, '(?is)<a\b[^>]*\sclass\s*=\s*"(?:[^"]*\s)?el-link(?:\s[^"]*)?"[^>]*>', 0)) AS a
  FROM heads
),
links AS (
  SELECT section, section_rank,
         regexp_extract(regexp_extract(a, '(?is)\shref\s*=\s*"([^"]*)"', 1),
           '^https://spesa\.bottega\.example/commerce/nav/supermercato/store/prodotto/\d+/', 0) AS url,
         regexp_extract(a, '(?is)\shref\s*=\s*"([^"]*)"', 1) AS href
  FROM anchors
)
SELECT url, arg_min(section, struct_pack(r := section_rank, s := section)) AS category,
       min(section_rank)::INTEGER AS section_rank
FROM links WHERE contains(href, '/prodotto/') AND url <> ''
GROUP BY url
"""

RECATEGORIZE_CATALOG_SQL = f"""
WITH links AS ({CATEGORY_LINKS_SQL}),
c AS (
  SELECT *, nullif(regexp_extract(url,
           '^https://spesa\\.bottega\\.example/commerce/nav/supermercato/store/prodotto/\\d+/', 0), '') AS canon
  FROM catalog
)
SELECT c.line_no, c.id, c.url,
       CASE WHEN c.category IN ('', 'Nessuna', 'N/A') AND l.category IS NOT NULL THEN l.category
            ELSE c.category END AS category,
       (c.category IN ('', 'Nessuna', 'N/A') AND l.category IS NOT NULL) AS backfilled
FROM c LEFT JOIN links l ON c.canon = l.url
"""

BACKFILL_SUMMARY_SQL = f"""
WITH sections AS (
  SELECT section AS category, min(section_rank)::INTEGER AS section_rank FROM result_pages
  WHERE site = 'grocery' GROUP BY section
),
u AS (SELECT category, count(*) AS urls FROM ({CATEGORY_LINKS_SQL}) GROUP BY category),
b AS (SELECT category, count(*) AS backfilled FROM ({RECATEGORIZE_CATALOG_SQL}) WHERE backfilled GROUP BY category)
SELECT s.category, s.section_rank, coalesce(u.urls, 0) AS urls, coalesce(b.backfilled, 0) AS backfilled
FROM sections s LEFT JOIN u USING (category) LEFT JOIN b USING (category)
"""

PAGES_UNTIL_EMPTY_SQL = r"""
WITH p AS (
  SELECT crawl_id, section, page_no, html FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetched_at) AS rn
    FROM result_pages WHERE site = 'homes'
  ) WHERE rn = 1
),
a AS (
  SELECT crawl_id, section, page_no,
    len(list_filter(regexp_extract_all(html, '(?is)<article\b[^>]*>.*?</article\s*>', 0),
      lambda t: list_contains(
                  string_split_regex(trim(regexp_extract(regexp_extract(t, '(?s)^<[^>]*>', 0),
                                                         '(?is)\sclass\s*=\s*"([^"]*)"', 1)), '\s+'), 'item')
                AND regexp_extract(regexp_extract(t, '(?s)^<[^>]*>', 0),
                                   '(?is)\sdata-element-id\s*=\s*"([^"]*)"', 1) <> '')) AS articles
  FROM p
),
f AS (SELECT *, min(CASE WHEN articles = 0 THEN page_no END) OVER (PARTITION BY crawl_id) AS first_empty FROM a)
SELECT crawl_id, section AS segment, page_no, articles::INTEGER AS articles
FROM f
WHERE page_no <= CASE section WHEN 'flipping' THEN 3 WHEN 'premium' THEN 2 END
  AND (first_empty IS NULL OR page_no < first_empty)
"""

NEW_LISTINGS_SQL = r"""
WITH p AS (
  SELECT crawl_id, section, page_no, fetched_at, html FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetched_at) AS rn
    FROM result_pages WHERE site = 'homes'
  ) WHERE rn = 1
),
a AS (
  SELECT crawl_id, section, page_no, fetched_at,
    list_transform(
      list_filter(regexp_extract_all(html, '(?is)<article\b[^>]*>.*?</article\s*>', 0),
        lambda t: list_contains(
                    string_split_regex(trim(regexp_extract(regexp_extract(t, '(?s)^<[^>]*>', 0),
                                                           '(?is)\sclass\s*=\s*"([^"]*)"', 1)), '\s+'), 'item')
                  AND regexp_extract(regexp_extract(t, '(?s)^<[^>]*>', 0),
                                     '(?is)\sdata-element-id\s*=\s*"([^"]*)"', 1) <> ''),
      lambda t: regexp_extract(regexp_extract(t, '(?s)^<[^>]*>', 0), '(?is)\sdata-element-id\s*=\s*"([^"]*)"', 1)
    ) AS ids
  FROM p
),
f AS (SELECT *, min(CASE WHEN len(ids) = 0 THEN page_no END) OVER (PARTITION BY crawl_id) AS first_empty FROM a),
kept AS (
  SELECT * FROM f
  WHERE page_no <= CASE section WHEN 'flipping' THEN 3 WHEN 'premium' THEN 2 END
    AND (first_empty IS NULL OR page_no < first_empty)
),
cards AS (
  SELECT crawl_id, section AS segment, page_no, fetched_at, t.i::INTEGER AS position, ids[t.i] AS id
  FROM kept, range(1, len(ids) + 1) t(i)
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY segment, id ORDER BY fetched_at, crawl_id, page_no, position) AS rn
  FROM cards
)
SELECT segment, id, crawl_id, page_no, position FROM firsts c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.segment = c.segment AND l.id = c.id)
"""

FALLBACK_CLOZES_SQL = r"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, para_no ORDER BY generated_at DESC) AS rn FROM card_drafts
  ) WHERE rn = 1
),
c AS (
  SELECT doc_id, para_no, explanation,
         regexp_replace(regexp_replace(cloze, '^\s+|\s+$', '', 'g'), '\{+c(\d+)::(.*?)\}+', '{{c\1::\2}}', 'g') AS rc
  FROM l
),
w AS (
  SELECT *, coalesce(regexp_matches(rc, '\{\{c\d+::.*?\}\}'), false) AS ok,
         CASE WHEN explanation IS NULL THEN NULL
              ELSE list_filter(regexp_split_to_array(explanation, '\s+'), lambda x: x <> '') END AS ws
  FROM c
)
SELECT doc_id, para_no,
  CASE WHEN ok THEN rc
       ELSE '{{c1::' || array_to_string(ws[1:3], ' ') || '}} ' || array_to_string(ws[4:], ' ') END AS text,
  explanation AS extra,
  CASE WHEN ok THEN 'model' ELSE 'fallback' END AS source
FROM w
WHERE rc IS NOT NULL AND rc <> '' AND (ok OR coalesce(len(ws), 0) >= 3)
"""

LISTING_RUN_SUMMARY_SQL = f"""
WITH k AS ({PAGES_UNTIL_EMPTY_SQL}),
n AS ({NEW_LISTINGS_SQL}),
g AS ({ENRICH_GEO_SQL}),
a AS ({DEAL_ANALYSIS_SQL}),
added AS (SELECT n.segment, n.id, coalesce(g.geo_id, 'PENDING') AS geo_id FROM n LEFT JOIN g ON n.id = g.listing_id),
ok AS (
  SELECT * FROM added
  WHERE NOT starts_with(geo_id, 'ERROR')
    AND geo_id NOT IN ('PENDING', 'TIMEOUT', 'N/A', 'TIMEOUT_OR_PARSE_FAIL', 'CHALLENGE_BLOCKED',
                       'CRITICAL_WORKER_ERROR')
)
SELECT (SELECT coalesce(sum(articles), 0) FROM k)::BIGINT AS scraped,
       (SELECT count(*) FROM added) AS unseen,
       (SELECT count(*) FROM ok) AS geo_ok,
       (SELECT count(*) FROM added) - (SELECT count(*) FROM ok) AS geo_failed,
       (SELECT count(*) FROM a) AS analysed,
       (SELECT count(*) FROM a WHERE is_deal) AS accepted
"""

BUILD_NOTES_SQL = (
    "WITH c AS (" + FALLBACK_CLOZES_SQL + r"""),
src AS (SELECT doc_id, arg_min(path, page_no) AS path FROM document_pages GROUP BY doc_id),
v AS (
  SELECT c.*, s.path FROM c LEFT JOIN src s USING (doc_id)
  WHERE regexp_matches(c.text, '\{\{c\d+::.*?\}\}')
)
SELECT doc_id, para_no, 'Documents' AS deckName, 'Cloze' AS modelName,
  struct_pack(Text := text, Extra := extra) AS fields,
  struct_pack(allowDuplicate := false, duplicateScope := 'deck',
              duplicateScopeOptions := struct_pack(deckName := 'Documents', checkChildren := false))
    AS options,
  ['generated',
   CASE WHEN path IS NULL THEN 'source_'
        ELSE 'source_' || lower(translate(regexp_replace(regexp_extract(path, '[^/]*$', 0), '(.)\.[^.]*$', '\1'),
                                          ' -', '__')) END] AS tags
FROM v
""")

DEDUPE_NOTES_SQL = (
    "WITH n AS (" + BUILD_NOTES_SQL + r"""),
r AS (
  SELECT doc_id, para_no, deckName, fields.Text AS text,
         row_number() OVER (PARTITION BY deckName, fields.Text ORDER BY doc_id, para_no) AS rn
  FROM n
)
SELECT doc_id, para_no, deckName, text FROM r WHERE rn = 1
""")

DEAL_ALERTS_SQL = f"""
WITH a AS ({DEAL_ANALYSIS_SQL}),
d AS (
  SELECT * FROM a
  WHERE is_deal AND NOT (contains(lower(title), 'nuda proprietà') OR contains(lower(title), 'usufrutto')
                         OR contains(lower(title), 'box') OR contains(lower(title), 'garage')
                         OR contains(lower(title), 'asta'))
)
SELECT id,
  '💰 **GOLD MINE ARBITRAGE DETECTED** 💰' || chr(10) || chr(10) || '📍 **Property:** ' || title || chr(10)
  || '💶 **Acquisition Cost:** €' || format('{{:,}}', trunc(price)::BIGINT) || chr(10)
  || '🛠️ **Est. Reno Expenses:** €' || format('{{:,}}', trunc(area * 1000.0)::BIGINT) || chr(10)
  || '🚀 **Target Resale Value:** €' || format('{{:,}}', trunc(estimated_resale_value)::BIGINT) || chr(10)
  || '---------------------------' || chr(10)
  || '📈 **ESTIMATED PROFIT MARGIN: €' || format('{{:,}}', trunc(potential_profit)::BIGINT) || '**' || chr(10)
  || '---------------------------' || chr(10)
  || '📉 **Purchase Discount:** `' || deviation_pct::VARCHAR || '%` vs local ruins' || chr(10)
  || '📊 GeoID: `' || geo_id || '` (supported by ' || zone_density::VARCHAR || ' area units)' || chr(10) || chr(10)
  || '🔗 [View Listing](' || url || ')' AS message
FROM d
"""

REVALUE_DEALS_SQL = f"""
WITH medians AS ({ZONE_MEDIANS_SQL}),
valued AS (
  SELECT h.id, h.geo_id, h.potential_profit AS recorded_profit, m.premium_median_mq AS median_now,
         m.premium_median_mq * h.area - (h.price + 1000.0 * h.area) AS profit_now
  FROM (SELECT DISTINCT id, geo_id, potential_profit, area, price FROM deal_history) h
  LEFT JOIN medians m USING (geo_id)
)
SELECT *, profit_now - recorded_profit AS profit_change, coalesce(profit_now >= 40000, false) AS still_pays
FROM valued
"""

ORACLES = {
    "revalue_deals": REVALUE_DEALS_SQL,
    "deal_alerts": DEAL_ALERTS_SQL,
    "build_notes": BUILD_NOTES_SQL,
    "dedupe_notes": DEDUPE_NOTES_SQL,
    "listing_run_summary": LISTING_RUN_SUMMARY_SQL,
    "fallback_clozes": FALLBACK_CLOZES_SQL,
    "new_listings": NEW_LISTINGS_SQL,
    "pages_until_empty": PAGES_UNTIL_EMPTY_SQL,
    "category_links": CATEGORY_LINKS_SQL,
    "recategorize_catalog": RECATEGORIZE_CATALOG_SQL,
    "backfill_summary": BACKFILL_SUMMARY_SQL,
    "product_fields": PRODUCT_FIELDS_SQL,
    "map_categories": MAP_CATEGORIES_SQL,
    "product_categories": PRODUCT_CATEGORIES_SQL,
    "find_deals": FIND_DEALS_SQL,
    "profit_map": PROFIT_MAP_SQL,
    "deviation_histogram": DEVIATION_HISTOGRAM_SQL,
    "merge_deal_history": MERGE_DEAL_HISTORY_SQL,
    "catalog_nutrient_coverage": CATALOG_NUTRIENT_COVERAGE_SQL,
    "repairable_zones": REPAIRABLE_ZONES_SQL,
    "top_deals": TOP_DEALS_SQL,
    "near_misses": NEAR_MISSES_SQL,
    "deal_roi_ranking": DEAL_ROI_RANKING_SQL,
    "price_area_points": PRICE_AREA_POINTS_SQL,
    "zone_report": ZONE_REPORT_SQL,
    "geo_status_counts": GEO_STATUS_COUNTS_SQL,
    "product_fetch_status": PRODUCT_FETCH_STATUS_SQL,
    "dead_letter_products": DEAD_LETTER_PRODUCTS_SQL,
    "repair_clozes": REPAIR_CLOZES_SQL,
    "category_price_stats": CATEGORY_PRICE_STATS_SQL,
    "cheapest_protein": CHEAPEST_PROTEIN_SQL,
    "valid_listings": VALID_LISTINGS_SQL,
    "zone_medians": ZONE_MEDIANS_SQL,
    "zone_stats": ZONE_STATS_SQL,
    "deal_analysis": DEAL_ANALYSIS_SQL,
    "province_segment_stats": PROVINCE_SEGMENT_STATS_SQL,
    "catalog_category_counts": CATALOG_CATEGORY_COUNTS_SQL,
    "food_pools": FOOD_POOLS_SQL,
    "constraint_coverage": CONSTRAINT_COVERAGE_SQL,
    "enrich_geo": ENRICH_GEO_SQL,
    "typed_catalog": TYPED_CATALOG_SQL,
}

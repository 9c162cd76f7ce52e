WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
names AS (SELECT * FROM (VALUES ('price', 0), ('discount_percent', 1), ('expected_margin', 2), ('days_to_policy_expiry', 3), ('minutes_since_abandonment', 4), ('days_since_last_visit', 5), ('sessions_last_7d', 6), ('offer_views_last_7d', 7), ('price_comparisons_last_7d', 8), ('visited_offer_page', 9), ('has_previous_purchase', 10), ('incoming_call_last_24h', 11), ('product_type', 12), ('channel', 13), ('device', 14), ('payment_type', 15), ('insurance_company', 16), ('partner', 17), ('city', 18)) t(column_name, pos)),
long AS (
  UNPIVOT (SELECT completed_purchase AS y, CAST(price AS DOUBLE) AS price, CAST(discount_percent AS DOUBLE) AS discount_percent, CAST(expected_margin AS DOUBLE) AS expected_margin, CAST(days_to_policy_expiry AS DOUBLE) AS days_to_policy_expiry, CAST(minutes_since_abandonment AS DOUBLE) AS minutes_since_abandonment, CAST(days_since_last_visit AS DOUBLE) AS days_since_last_visit, CAST(sessions_last_7d AS DOUBLE) AS sessions_last_7d, CAST(offer_views_last_7d AS DOUBLE) AS offer_views_last_7d, CAST(price_comparisons_last_7d AS DOUBLE) AS price_comparisons_last_7d, CAST(visited_offer_page AS DOUBLE) AS visited_offer_page, CAST(has_previous_purchase AS DOUBLE) AS has_previous_purchase, CAST(incoming_call_last_24h AS DOUBLE) AS incoming_call_last_24h FROM curated)
  ON price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME column_name VALUE v
),
shape AS (
  SELECT column_name, min(v) AS lo, max(v) AS hi, bool_and(v = floor(v)) AND count(DISTINCT v) <= 18 AS by_value
  FROM long GROUP BY column_name
),
-- whole-valued columns with at most 18 values: one bin per value
by_value AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS INT) AS bin_index,
         CAST(NULL AS VARCHAR) AS label, v AS low, v AS high, n, rate, known
  FROM (SELECT l.column_name, l.v, count(*) AS n, avg(l.y) AS rate, count(l.y) AS known
        FROM long l JOIN shape s USING (column_name) WHERE s.by_value GROUP BY l.column_name, l.v)
),
-- the rest: 18 equal-width bins from min to max, the last one closed
binned AS (
  SELECT l.column_name,
         len(list_filter(list_transform(range(1, 18), lambda i: s.lo + (s.hi - s.lo) / 18.0 * i), lambda e: e <= l.v)) AS bin_index,
         l.y
  FROM long l JOIN shape s USING (column_name) WHERE NOT s.by_value
),
ranged AS (
  SELECT s.column_name, CAST(g.b AS INT) AS bin_index, CAST(NULL AS VARCHAR) AS label,
         s.lo + (s.hi - s.lo) / 18.0 * g.b AS low,
         CASE WHEN g.b = 17 THEN s.hi ELSE s.lo + (s.hi - s.lo) / 18.0 * (g.b + 1) END AS high,
         coalesce(c.n, 0) AS n, c.rate, coalesce(c.known, 0) AS known
  FROM shape s CROSS JOIN (SELECT range AS b FROM range(0, 18)) g
  LEFT JOIN (SELECT column_name, bin_index, count(*) AS n, avg(y) AS rate, count(y) AS known FROM binned GROUP BY ALL) c
    ON c.column_name = s.column_name AND c.bin_index = g.b
  WHERE NOT s.by_value
),
-- categorical columns: the six most frequent non-null levels
levels AS (
  SELECT column_name, CAST(bin_index AS INT) AS bin_index, label, CAST(NULL AS DOUBLE) AS low, CAST(NULL AS DOUBLE) AS high,
         n, rate, known
  FROM (
    SELECT column_name, label, count(*) AS n, avg(y) AS rate, count(y) AS known,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1 AS bin_index
    FROM (UNPIVOT (SELECT completed_purchase AS y, product_type, channel, device, payment_type, insurance_company, partner, city FROM curated)
          ON product_type, channel, device, payment_type, insurance_company, partner, city INTO NAME column_name VALUE label)
    GROUP BY column_name, label
  ) WHERE bin_index < 6
),
all_ AS (SELECT * FROM by_value UNION ALL SELECT * FROM ranged UNION ALL SELECT * FROM levels)
SELECT column_name, bin_index, label, low, high, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 50 AND known > 0 THEN rate END AS conversion
FROM all_

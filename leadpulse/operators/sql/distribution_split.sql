WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
known AS (SELECT * FROM curated WHERE completed_purchase IS NOT NULL),
outcomes AS (SELECT DISTINCT completed_purchase AS outcome FROM known),
long AS (
  UNPIVOT (SELECT completed_purchase AS y, CAST(price AS DOUBLE) AS price, CAST(discount_percent AS DOUBLE) AS discount_percent, CAST(expected_margin AS DOUBLE) AS expected_margin, CAST(days_to_policy_expiry AS DOUBLE) AS days_to_policy_expiry, CAST(minutes_since_abandonment AS DOUBLE) AS minutes_since_abandonment, CAST(days_since_last_visit AS DOUBLE) AS days_since_last_visit, CAST(sessions_last_7d AS DOUBLE) AS sessions_last_7d, CAST(offer_views_last_7d AS DOUBLE) AS offer_views_last_7d, CAST(price_comparisons_last_7d AS DOUBLE) AS price_comparisons_last_7d, CAST(visited_offer_page AS DOUBLE) AS visited_offer_page, CAST(has_previous_purchase AS DOUBLE) AS has_previous_purchase, CAST(incoming_call_last_24h AS DOUBLE) AS incoming_call_last_24h FROM known)
  ON price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME column_name VALUE v
),
shape AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM long GROUP BY column_name),
-- 26 equal-width bins from min to max, the last one closed
counts AS (
  SELECT l.column_name, l.y AS outcome,
         len(list_filter(list_transform(range(1, 26), lambda i: s.lo + (s.hi - s.lo) / 26.0 * i), lambda e: e <= l.v)) AS bin_index,
         count(*) AS c
  FROM long l JOIN shape s USING (column_name) GROUP BY ALL
),
totals AS (SELECT column_name, y AS outcome, count(*) AS t FROM long GROUP BY ALL),
ranged AS (
  SELECT s.column_name, CAST(g.b AS INT) AS bin_index, CAST(NULL AS VARCHAR) AS label,
         s.lo + (s.hi - s.lo) / 26.0 * g.b AS low,
         CASE WHEN g.b = 25 THEN s.hi ELSE s.lo + (s.hi - s.lo) / 26.0 * (g.b + 1) END AS high,
         CAST(o.outcome AS INT) AS outcome,
         CASE WHEN t.t > 0 THEN coalesce(c.c, 0) / t.t ELSE 0 END AS share
  FROM shape s CROSS JOIN (SELECT range AS b FROM range(0, 26)) g CROSS JOIN outcomes o
  LEFT JOIN counts c ON c.column_name = s.column_name AND c.bin_index = g.b AND c.outcome = o.outcome
  LEFT JOIN totals t ON t.column_name = s.column_name AND t.outcome = o.outcome
),
-- categorical columns: the six most frequent non-null levels over both outcomes
lv AS (
  UNPIVOT (SELECT completed_purchase AS y, product_type, channel, device, payment_type, insurance_company, partner, city FROM known)
  ON product_type, channel, device, payment_type, insurance_company, partner, city INTO NAME column_name VALUE label
),
top AS (
  SELECT * FROM (
    SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1 AS bin_index
    FROM lv GROUP BY column_name, label
  ) WHERE bin_index < 6
),
lcounts AS (SELECT column_name, label, y AS outcome, count(*) AS c FROM lv GROUP BY ALL),
ltotals AS (SELECT column_name, y AS outcome, count(*) AS t FROM lv GROUP BY ALL),
levels AS (
  SELECT p.column_name, CAST(p.bin_index AS INT) AS bin_index, p.label, CAST(NULL AS DOUBLE) AS low,
         CAST(NULL AS DOUBLE) AS high, CAST(o.outcome AS INT) AS outcome,
         CASE WHEN t.t > 0 THEN coalesce(c.c, 0) / t.t ELSE 0 END AS share
  FROM top p CROSS JOIN outcomes o
  LEFT JOIN lcounts c ON c.column_name = p.column_name AND c.label = p.label AND c.outcome = o.outcome
  LEFT JOIN ltotals t ON t.column_name = p.column_name AND t.outcome = o.outcome
)
SELECT * FROM ranged UNION ALL SELECT * FROM levels

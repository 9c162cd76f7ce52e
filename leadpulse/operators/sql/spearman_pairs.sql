WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
opos AS (SELECT * FROM (VALUES ('price', 0), ('discount_percent', 1), ('expected_margin', 2), ('days_to_policy_expiry', 3), ('minutes_since_abandonment', 4), ('days_since_last_visit', 5), ('sessions_last_7d', 6), ('offer_views_last_7d', 7), ('price_comparisons_last_7d', 8), ('visited_offer_page', 9), ('has_previous_purchase', 10), ('incoming_call_last_24h', 11)) t(col, pos)),
long AS (
  UNPIVOT (SELECT lead_id, CAST(price AS DOUBLE) AS price, CAST(discount_percent AS DOUBLE) AS discount_percent, CAST(expected_margin AS DOUBLE) AS expected_margin, CAST(days_to_policy_expiry AS DOUBLE) AS days_to_policy_expiry, CAST(minutes_since_abandonment AS DOUBLE) AS minutes_since_abandonment, CAST(days_since_last_visit AS DOUBLE) AS days_since_last_visit, CAST(sessions_last_7d AS DOUBLE) AS sessions_last_7d, CAST(offer_views_last_7d AS DOUBLE) AS offer_views_last_7d, CAST(price_comparisons_last_7d AS DOUBLE) AS price_comparisons_last_7d, CAST(visited_offer_page AS DOUBLE) AS visited_offer_page, CAST(has_previous_purchase AS DOUBLE) AS has_previous_purchase, CAST(incoming_call_last_24h AS DOUBLE) AS incoming_call_last_24h FROM curated) ON price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME col VALUE v
),
pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, a.v AS va, b.v AS vb
  FROM long a JOIN long b USING (lead_id)
  JOIN opos pa ON pa.col = a.col JOIN opos pb ON pb.col = b.col
  WHERE pa.pos < pb.pos
),
-- average ranks within each pair's complete rows
ranked AS (
  SELECT col_a, col_b,
         rank() OVER (PARTITION BY col_a, col_b ORDER BY va) + (count(*) OVER (PARTITION BY col_a, col_b, va) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY col_a, col_b ORDER BY vb) + (count(*) OVER (PARTITION BY col_a, col_b, vb) - 1) / 2.0 AS rb
  FROM pairs
)
SELECT col_a, col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN greatest(least(corr(ra, rb), 1), -1) END AS rho
FROM ranked GROUP BY col_a, col_b

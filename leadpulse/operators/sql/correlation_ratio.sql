WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
num AS (
  UNPIVOT (SELECT coalesce(product_type, '?') AS product_type, coalesce(channel, '?') AS channel, coalesce(device, '?') AS device, coalesce(payment_type, '?') AS payment_type, coalesce(insurance_company, '?') AS insurance_company, coalesce(partner, '?') AS partner, coalesce(city, '?') AS city, CAST(price AS DOUBLE) AS price, CAST(discount_percent AS DOUBLE) AS discount_percent, CAST(expected_margin AS DOUBLE) AS expected_margin, CAST(days_to_policy_expiry AS DOUBLE) AS days_to_policy_expiry, CAST(minutes_since_abandonment AS DOUBLE) AS minutes_since_abandonment, CAST(days_since_last_visit AS DOUBLE) AS days_since_last_visit, CAST(sessions_last_7d AS DOUBLE) AS sessions_last_7d, CAST(offer_views_last_7d AS DOUBLE) AS offer_views_last_7d, CAST(price_comparisons_last_7d AS DOUBLE) AS price_comparisons_last_7d, CAST(visited_offer_page AS DOUBLE) AS visited_offer_page, CAST(has_previous_purchase AS DOUBLE) AS has_previous_purchase, CAST(incoming_call_last_24h AS DOUBLE) AS incoming_call_last_24h FROM curated)
  ON price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME numeric_col VALUE x
),
both_ AS (UNPIVOT num ON product_type, channel, device, payment_type, insurance_company, partner, city INTO NAME category_col VALUE level),
total AS (SELECT numeric_col, avg(x) AS mu, var_pop(x) * count(*) AS ss FROM num GROUP BY numeric_col),
groups AS (SELECT numeric_col, category_col, level, count(*) AS n, avg(x) AS m FROM both_ GROUP BY ALL),
between_ AS (
  SELECT g.numeric_col, g.category_col, sum(g.n * (g.m - t.mu) * (g.m - t.mu)) AS sb, max(t.ss) AS ss
  FROM groups g JOIN total t USING (numeric_col) GROUP BY g.numeric_col, g.category_col
)
SELECT numeric_col, category_col, CASE WHEN ss > 0 THEN sqrt(least(sb / ss, 1)) ELSE 0 END AS eta FROM between_

WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
-- ordered lead columns in report order
names AS (SELECT * FROM (VALUES ('price', 0), ('discount_percent', 1), ('expected_margin', 2), ('days_to_policy_expiry', 3), ('minutes_since_abandonment', 4), ('days_since_last_visit', 5), ('sessions_last_7d', 6), ('offer_views_last_7d', 7), ('price_comparisons_last_7d', 8), ('visited_offer_page', 9), ('has_previous_purchase', 10), ('incoming_call_last_24h', 11)) t(column_name, pos)),
long AS (
  UNPIVOT (SELECT completed_purchase AS y, CAST(price AS DOUBLE) AS price, CAST(discount_percent AS DOUBLE) AS discount_percent, CAST(expected_margin AS DOUBLE) AS expected_margin, CAST(days_to_policy_expiry AS DOUBLE) AS days_to_policy_expiry, CAST(minutes_since_abandonment AS DOUBLE) AS minutes_since_abandonment, CAST(days_since_last_visit AS DOUBLE) AS days_since_last_visit, CAST(sessions_last_7d AS DOUBLE) AS sessions_last_7d, CAST(offer_views_last_7d AS DOUBLE) AS offer_views_last_7d, CAST(price_comparisons_last_7d AS DOUBLE) AS price_comparisons_last_7d, CAST(visited_offer_page AS DOUBLE) AS visited_offer_page, CAST(has_previous_purchase AS DOUBLE) AS has_previous_purchase, CAST(incoming_call_last_24h AS DOUBLE) AS incoming_call_last_24h FROM curated WHERE completed_purchase IS NOT NULL)
  ON price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME column_name VALUE v
),
counts AS (
  SELECT column_name, v, count(*) FILTER (WHERE y = 1) AS a, count(*) FILTER (WHERE y <> 1) AS b
  FROM long GROUP BY column_name, v
),
cum AS (
  SELECT column_name,
         sum(a) OVER (PARTITION BY column_name ORDER BY v ROWS UNBOUNDED PRECEDING) AS ca,
         sum(b) OVER (PARTITION BY column_name ORDER BY v ROWS UNBOUNDED PRECEDING) AS cb,
         sum(a) OVER (PARTITION BY column_name) AS ta, sum(b) OVER (PARTITION BY column_name) AS tb
  FROM counts
),
gaps AS (
  SELECT column_name, max(ta) AS ta, max(tb) AS tb,
         max(CASE WHEN ta > 0 AND tb > 0 THEN abs(ca / ta - cb / tb) END) AS ks
  FROM cum GROUP BY column_name
)
SELECT n.column_name, CAST(coalesce(ta, 0) AS BIGINT) AS n_buyers, CAST(coalesce(tb, 0) AS BIGINT) AS n_nonbuyers, ks
FROM names n LEFT JOIN gaps g USING (column_name)

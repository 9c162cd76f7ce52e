WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
aged AS (SELECT CAST(price AS DOUBLE) AS price, CAST(discount_percent AS DOUBLE) AS discount_percent, CAST(expected_margin AS DOUBLE) AS expected_margin, CAST(days_to_policy_expiry AS DOUBLE) AS days_to_policy_expiry, CAST(minutes_since_abandonment AS DOUBLE) AS minutes_since_abandonment, CAST(days_since_last_visit AS DOUBLE) AS days_since_last_visit, CAST(sessions_last_7d AS DOUBLE) AS sessions_last_7d, CAST(offer_views_last_7d AS DOUBLE) AS offer_views_last_7d, CAST(price_comparisons_last_7d AS DOUBLE) AS price_comparisons_last_7d, CAST(visited_offer_page AS DOUBLE) AS visited_offer_page, CAST(has_previous_purchase AS DOUBLE) AS has_previous_purchase, CAST(incoming_call_last_24h AS DOUBLE) AS incoming_call_last_24h FROM curated WHERE minutes_since_abandonment IS NOT NULL),
names AS (SELECT * FROM (VALUES ('price', 0), ('discount_percent', 1), ('expected_margin', 2), ('days_to_policy_expiry', 3), ('days_since_last_visit', 4), ('sessions_last_7d', 5), ('offer_views_last_7d', 6), ('price_comparisons_last_7d', 7), ('visited_offer_page', 8), ('has_previous_purchase', 9), ('incoming_call_last_24h', 10)) t(column_name, pos)),
long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, * FROM aged)
  ON price, discount_percent, expected_margin, days_to_policy_expiry, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME column_name VALUE v
),
-- every row of every column, the column's nulls filled with its mean
filled AS (
  SELECT n.column_name, a.minutes_since_abandonment AS m,
         coalesce(l.v, avg(l.v) OVER (PARTITION BY n.column_name)) AS x
  FROM names n CROSS JOIN (SELECT row_number() OVER () AS rid, * FROM aged) a
  LEFT JOIN long l ON l.column_name = n.column_name AND l.rid = a.rid
)
SELECT column_name, CASE WHEN var_pop(x) > 0 THEN corr(x, m) END AS corr FROM filled GROUP BY column_name

WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
cut AS (SELECT max(created_at) - INTERVAL 28 DAY AS cutoff FROM curated),
periods AS (SELECT c.*, c.created_at < cut.cutoff AS is_ref FROM curated c, cut),
-- reference-period deciles of every ordered column, duplicates dropped
edges AS (
  SELECT coalesce(list_sort(list_distinct(quantile_cont(CAST(price AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_price,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(discount_percent AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_discount_percent,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(expected_margin AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_expected_margin,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(days_to_policy_expiry AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_days_to_policy_expiry,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(minutes_since_abandonment AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_minutes_since_abandonment,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(days_since_last_visit AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_days_since_last_visit,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(sessions_last_7d AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_sessions_last_7d,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(offer_views_last_7d AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_offer_views_last_7d,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(price_comparisons_last_7d AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_price_comparisons_last_7d,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(visited_offer_page AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_visited_offer_page,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(has_previous_purchase AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_has_previous_purchase,
         coalesce(list_sort(list_distinct(quantile_cont(CAST(incoming_call_last_24h AS DOUBLE), [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))), []) AS e_incoming_call_last_24h
  FROM periods WHERE is_ref
),
keyed AS (
  SELECT is_ref, completed_purchase,
         coalesce(product_type, '(missing)') AS product_type,
         coalesce(channel, '(missing)') AS channel,
         coalesce(device, '(missing)') AS device,
         coalesce(payment_type, '(missing)') AS payment_type,
         coalesce(insurance_company, '(missing)') AS insurance_company,
         coalesce(partner, '(missing)') AS partner,
         coalesce(city, '(missing)') AS city,
         CASE WHEN price IS NULL THEN '(missing)' WHEN len(e_price) >= 3 THEN 'q' || CAST(len(list_filter(e_price[2:len(e_price) - 1], lambda x: x < CAST(price AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(price AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS price,
         CASE WHEN discount_percent IS NULL THEN '(missing)' WHEN len(e_discount_percent) >= 3 THEN 'q' || CAST(len(list_filter(e_discount_percent[2:len(e_discount_percent) - 1], lambda x: x < CAST(discount_percent AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(discount_percent AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS discount_percent,
         CASE WHEN expected_margin IS NULL THEN '(missing)' WHEN len(e_expected_margin) >= 3 THEN 'q' || CAST(len(list_filter(e_expected_margin[2:len(e_expected_margin) - 1], lambda x: x < CAST(expected_margin AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(expected_margin AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS expected_margin,
         CASE WHEN days_to_policy_expiry IS NULL THEN '(missing)' WHEN len(e_days_to_policy_expiry) >= 3 THEN 'q' || CAST(len(list_filter(e_days_to_policy_expiry[2:len(e_days_to_policy_expiry) - 1], lambda x: x < CAST(days_to_policy_expiry AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(days_to_policy_expiry AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS days_to_policy_expiry,
         CASE WHEN minutes_since_abandonment IS NULL THEN '(missing)' WHEN len(e_minutes_since_abandonment) >= 3 THEN 'q' || CAST(len(list_filter(e_minutes_since_abandonment[2:len(e_minutes_since_abandonment) - 1], lambda x: x < CAST(minutes_since_abandonment AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(minutes_since_abandonment AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS minutes_since_abandonment,
         CASE WHEN days_since_last_visit IS NULL THEN '(missing)' WHEN len(e_days_since_last_visit) >= 3 THEN 'q' || CAST(len(list_filter(e_days_since_last_visit[2:len(e_days_since_last_visit) - 1], lambda x: x < CAST(days_since_last_visit AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(days_since_last_visit AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS days_since_last_visit,
         CASE WHEN sessions_last_7d IS NULL THEN '(missing)' WHEN len(e_sessions_last_7d) >= 3 THEN 'q' || CAST(len(list_filter(e_sessions_last_7d[2:len(e_sessions_last_7d) - 1], lambda x: x < CAST(sessions_last_7d AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(sessions_last_7d AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS sessions_last_7d,
         CASE WHEN offer_views_last_7d IS NULL THEN '(missing)' WHEN len(e_offer_views_last_7d) >= 3 THEN 'q' || CAST(len(list_filter(e_offer_views_last_7d[2:len(e_offer_views_last_7d) - 1], lambda x: x < CAST(offer_views_last_7d AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(offer_views_last_7d AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS offer_views_last_7d,
         CASE WHEN price_comparisons_last_7d IS NULL THEN '(missing)' WHEN len(e_price_comparisons_last_7d) >= 3 THEN 'q' || CAST(len(list_filter(e_price_comparisons_last_7d[2:len(e_price_comparisons_last_7d) - 1], lambda x: x < CAST(price_comparisons_last_7d AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(price_comparisons_last_7d AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS price_comparisons_last_7d,
         CASE WHEN visited_offer_page IS NULL THEN '(missing)' WHEN len(e_visited_offer_page) >= 3 THEN 'q' || CAST(len(list_filter(e_visited_offer_page[2:len(e_visited_offer_page) - 1], lambda x: x < CAST(visited_offer_page AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(visited_offer_page AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS visited_offer_page,
         CASE WHEN has_previous_purchase IS NULL THEN '(missing)' WHEN len(e_has_previous_purchase) >= 3 THEN 'q' || CAST(len(list_filter(e_has_previous_purchase[2:len(e_has_previous_purchase) - 1], lambda x: x < CAST(has_previous_purchase AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(has_previous_purchase AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS has_previous_purchase,
         CASE WHEN incoming_call_last_24h IS NULL THEN '(missing)' WHEN len(e_incoming_call_last_24h) >= 3 THEN 'q' || CAST(len(list_filter(e_incoming_call_last_24h[2:len(e_incoming_call_last_24h) - 1], lambda x: x < CAST(incoming_call_last_24h AS DOUBLE))) AS VARCHAR) ELSE regexp_replace(regexp_replace(CAST(incoming_call_last_24h AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') END AS incoming_call_last_24h
  FROM periods, edges
),
long AS (UNPIVOT keyed ON product_type, channel, device, payment_type, insurance_company, partner, city, price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME column_name VALUE bin_key),
counts AS (
  SELECT column_name, bin_key, count(*) FILTER (WHERE is_ref) AS n_ref, count(*) FILTER (WHERE NOT is_ref) AS n_cur,
         avg(CASE WHEN is_ref THEN completed_purchase END) AS rate_ref,
         avg(CASE WHEN NOT is_ref THEN completed_purchase END) AS rate_cur
  FROM long GROUP BY ALL
),
totals AS (SELECT count(*) FILTER (WHERE is_ref) AS big_ref, count(*) FILTER (WHERE NOT is_ref) AS big_cur FROM periods),
bins AS (
  SELECT column_name, bin_key, n_ref, n_cur, n_ref / big_ref AS p_ref, n_cur / big_cur AS p_cur, rate_ref, rate_cur
  FROM counts, totals
),
base AS (
  SELECT avg(CASE WHEN is_ref THEN completed_purchase END) AS base_ref,
         avg(CASE WHEN NOT is_ref THEN completed_purchase END) AS base_cur
  FROM periods
)
,
solid AS (
  SELECT bins.*, rate_ref / base_ref AS lift_ref, rate_cur / base_cur AS lift_cur,
         sqrt(pow(sqrt(rate_cur * (1 - rate_cur) / n_cur) / base_cur, 2)
              + pow(sqrt(rate_ref * (1 - rate_ref) / n_ref) / base_ref, 2)) AS se
  FROM bins, base WHERE n_ref >= 200 AND n_cur >= 200
)
SELECT column_name, bin_key, n_ref, n_cur, lift_ref, lift_cur, CASE WHEN se <> 0 THEN (lift_cur - lift_ref) / se END AS z
FROM solid

WITH rows AS (SELECT DISTINCT * FROM lead_rows),
per_lead AS (
  SELECT lead_id, count(*) AS n,
         (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 60000000.0 AS gap,
         count(DISTINCT minutes_since_abandonment) <= 1 AS same_age,
         count(DISTINCT product_type) AS product_type, count(DISTINCT channel) AS channel,
         count(DISTINCT device) AS device, count(DISTINCT partner) AS partner, count(DISTINCT city) AS city,
         count(DISTINCT insurance_company) AS insurance_company, count(DISTINCT payment_type) AS payment_type,
         count(DISTINCT price) AS price, count(DISTINCT discount_percent) AS discount_percent,
         count(DISTINCT expected_margin) AS expected_margin, count(DISTINCT days_to_policy_expiry) AS days_to_policy_expiry,
         count(DISTINCT minutes_since_abandonment) AS minutes_since_abandonment,
         count(DISTINCT sessions_last_7d) AS sessions_last_7d, count(DISTINCT offer_views_last_7d) AS offer_views_last_7d,
         count(DISTINCT price_comparisons_last_7d) AS price_comparisons_last_7d,
         count(DISTINCT days_since_last_visit) AS days_since_last_visit,
         count(DISTINCT has_previous_purchase) AS has_previous_purchase, count(DISTINCT visited_offer_page) AS visited_offer_page,
         count(DISTINCT incoming_call_last_24h) AS incoming_call_last_24h, count(DISTINCT completed_purchase) AS completed_purchase
  FROM rows GROUP BY lead_id HAVING count(*) >= 2
),
s AS (
  SELECT count(*) AS repeated_leads, min(gap) AS gap_min, quantile_cont(gap, 0.5) AS gap_median, max(gap) AS gap_max,
         count(*) FILTER (WHERE same_age) AS same_age_leads,
         count(*) FILTER (WHERE product_type > 1) AS product_type, count(*) FILTER (WHERE channel > 1) AS channel,
         count(*) FILTER (WHERE device > 1) AS device, count(*) FILTER (WHERE partner > 1) AS partner,
         count(*) FILTER (WHERE city > 1) AS city, count(*) FILTER (WHERE insurance_company > 1) AS insurance_company,
         count(*) FILTER (WHERE payment_type > 1) AS payment_type, count(*) FILTER (WHERE price > 1) AS price,
         count(*) FILTER (WHERE discount_percent > 1) AS discount_percent, count(*) FILTER (WHERE expected_margin > 1) AS expected_margin,
         count(*) FILTER (WHERE days_to_policy_expiry > 1) AS days_to_policy_expiry,
         count(*) FILTER (WHERE minutes_since_abandonment > 1) AS minutes_since_abandonment,
         count(*) FILTER (WHERE sessions_last_7d > 1) AS sessions_last_7d, count(*) FILTER (WHERE offer_views_last_7d > 1) AS offer_views_last_7d,
         count(*) FILTER (WHERE price_comparisons_last_7d > 1) AS price_comparisons_last_7d,
         count(*) FILTER (WHERE days_since_last_visit > 1) AS days_since_last_visit,
         count(*) FILTER (WHERE has_previous_purchase > 1) AS has_previous_purchase,
         count(*) FILTER (WHERE visited_offer_page > 1) AS visited_offer_page,
         count(*) FILTER (WHERE incoming_call_last_24h > 1) AS incoming_call_last_24h,
         count(*) FILTER (WHERE completed_purchase > 1) AS completed_purchase
  FROM per_lead
)
SELECT column_name, repeated_leads, CAST(leads_varying AS BIGINT) AS leads_varying, gap_min, gap_median, gap_max,
       same_age_leads
FROM s UNPIVOT (leads_varying FOR column_name IN (product_type, channel, device, partner, city, insurance_company,
  payment_type, price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment,
  sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, days_since_last_visit, has_previous_purchase,
  visited_offer_page, incoming_call_last_24h, completed_purchase))

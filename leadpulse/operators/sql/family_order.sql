WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
names AS (SELECT * FROM (VALUES ('price', 0), ('discount_percent', 1), ('expected_margin', 2), ('days_to_policy_expiry', 3), ('minutes_since_abandonment', 4), ('days_since_last_visit', 5), ('sessions_last_7d', 6), ('offer_views_last_7d', 7), ('price_comparisons_last_7d', 8), ('visited_offer_page', 9), ('has_previous_purchase', 10), ('incoming_call_last_24h', 11), ('product_type', 12), ('channel', 13), ('device', 14), ('payment_type', 15), ('insurance_company', 16), ('partner', 17), ('city', 18)) t(column_name, pos)),
known AS (SELECT * FROM curated WHERE completed_purchase IS NOT NULL),
long AS (
  UNPIVOT (SELECT lead_id, completed_purchase AS y, CAST(price AS DOUBLE) AS price, CAST(discount_percent AS DOUBLE) AS discount_percent, CAST(expected_margin AS DOUBLE) AS expected_margin, CAST(days_to_policy_expiry AS DOUBLE) AS days_to_policy_expiry, CAST(minutes_since_abandonment AS DOUBLE) AS minutes_since_abandonment, CAST(days_since_last_visit AS DOUBLE) AS days_since_last_visit, CAST(sessions_last_7d AS DOUBLE) AS sessions_last_7d, CAST(offer_views_last_7d AS DOUBLE) AS offer_views_last_7d, CAST(price_comparisons_last_7d AS DOUBLE) AS price_comparisons_last_7d, CAST(visited_offer_page AS DOUBLE) AS visited_offer_page, CAST(has_previous_purchase AS DOUBLE) AS has_previous_purchase, CAST(incoming_call_last_24h AS DOUBLE) AS incoming_call_last_24h FROM known)
  ON price, discount_percent, expected_margin, days_to_policy_expiry, minutes_since_abandonment, days_since_last_visit, sessions_last_7d, offer_views_last_7d, price_comparisons_last_7d, visited_offer_page, has_previous_purchase, incoming_call_last_24h INTO NAME column_name VALUE v
),
-- ordered columns: two-sample KS between buyers and non-buyers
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
ks AS (
  SELECT column_name, max(CASE WHEN ta > 0 AND tb > 0 THEN abs(ca / ta - cb / tb) END) AS strength
  FROM cum GROUP BY column_name
),
-- Spearman with the outcome, average ranks
ranked AS (
  SELECT column_name,
         rank() OVER (PARTITION BY column_name ORDER BY v) + (count(*) OVER (PARTITION BY column_name, v) - 1) / 2.0 AS rv,
         rank() OVER (PARTITION BY column_name ORDER BY y) + (count(*) OVER (PARTITION BY column_name, y) - 1) / 2.0 AS ry
  FROM long
),
rho AS (
  SELECT column_name,
         CASE WHEN count(*) >= 2 AND var_pop(rv) > 0 AND var_pop(ry) > 0 THEN greatest(least(corr(rv, ry), 1), -1) END AS rho
  FROM ranked GROUP BY column_name
),
ends AS (SELECT column_name, quantile_cont(v, 0.2) AS lo, quantile_cont(v, 0.8) AS hi FROM long GROUP BY column_name),
rates AS (
  SELECT l.column_name, avg(CASE WHEN l.v <= e.lo THEN l.y END) AS rate_low, avg(CASE WHEN l.v >= e.hi THEN l.y END) AS rate_high
  FROM long l JOIN ends e USING (column_name) GROUP BY l.column_name
),
ordered_ AS (
  SELECT k.column_name, 'KS' AS measure, k.strength, r.rho, t.rate_low, t.rate_high
  FROM ks k LEFT JOIN rho r USING (column_name) LEFT JOIN rates t USING (column_name)
),
-- categorical columns: sqrt(chi2 / n) against the outcome, continuity correction on 2 x 2
lv AS (
  UNPIVOT (SELECT completed_purchase AS y, coalesce(product_type, '?') AS product_type, coalesce(channel, '?') AS channel, coalesce(device, '?') AS device, coalesce(payment_type, '?') AS payment_type, coalesce(insurance_company, '?') AS insurance_company, coalesce(partner, '?') AS partner, coalesce(city, '?') AS city FROM known) ON product_type, channel, device, payment_type, insurance_company, partner, city INTO NAME column_name VALUE level
),
obs AS (SELECT column_name, level, y, count(*) AS o FROM lv GROUP BY ALL),
rt AS (SELECT column_name, level, sum(o) AS r FROM obs GROUP BY ALL),
ct AS (SELECT column_name, y, sum(o) AS c FROM obs GROUP BY ALL),
shape AS (SELECT column_name, sum(o) AS n, count(DISTINCT level) AS kl, count(DISTINCT y) AS ky FROM obs GROUP BY ALL),
cells AS (
  SELECT rt.column_name, rt.r * ct.c / s.n AS e, coalesce(o.o, 0) AS o, s.kl = 2 AND s.ky = 2 AS two_by_two
  FROM rt JOIN ct USING (column_name) JOIN shape s USING (column_name)
  LEFT JOIN obs o ON o.column_name = rt.column_name AND o.level = rt.level AND o.y = ct.y
),
chi AS (
  SELECT column_name,
         sum(pow(abs(o - e) - CASE WHEN two_by_two THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) AS chi2
  FROM cells GROUP BY column_name
),
solid AS (
  SELECT column_name, min(rate) AS rate_low, max(rate) AS rate_high
  FROM (SELECT column_name, level, count(*) AS n, avg(y) AS rate FROM lv GROUP BY ALL) WHERE n >= 200
  GROUP BY column_name
),
categorical AS (
  SELECT s.column_name, 'V' AS measure, CASE WHEN s.n > 0 THEN sqrt(greatest(c.chi2, 0) / s.n) END AS strength,
         CAST(NULL AS DOUBLE) AS rho, d.rate_low, d.rate_high
  FROM shape s JOIN chi c USING (column_name) LEFT JOIN solid d USING (column_name)
),
-- column families of the profile columns
families AS (SELECT * FROM (VALUES ('product_type', 'context'), ('channel', 'context'), ('device', 'context'), ('payment_type', 'context'), ('insurance_company', 'context'), ('partner', 'context'), ('city', 'context'), ('price', 'offer'), ('discount_percent', 'offer'), ('expected_margin', 'offer'), ('days_to_policy_expiry', 'clock'), ('minutes_since_abandonment', 'clock'), ('days_since_last_visit', 'clock'), ('sessions_last_7d', 'behaviour'), ('offer_views_last_7d', 'behaviour'), ('price_comparisons_last_7d', 'behaviour'), ('visited_offer_page', 'behaviour'), ('has_previous_purchase', 'behaviour'), ('incoming_call_last_24h', 'behaviour')) t(column_name, family)),
tc AS (SELECT * FROM ordered_ UNION ALL SELECT * FROM categorical)
SELECT tc.column_name, f.family, tc.strength AS separation
FROM tc JOIN families f USING (column_name)
ORDER BY CASE f.family WHEN 'context' THEN 1 WHEN 'offer' THEN 2 WHEN 'clock' THEN 3 ELSE 4 END,
         separation DESC NULLS LAST, tc.column_name

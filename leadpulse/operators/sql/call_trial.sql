WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), newest_score AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY predicted_at DESC, score_id DESC) AS rn
    FROM score_history) WHERE rn = 1
), leads AS (
  SELECT sha256(lead_id) AS h, ('0x' || substr(sha256(lead_id), 1, 8))::BIGINT % 3 AS a, completed_purchase AS y, probability,
         coalesce(visited_offer_page = 1, false)::INT + coalesce(has_previous_purchase = 1, false)::INT
         + coalesce(days_to_policy_expiry <= 7, false)::INT + coalesce(minutes_since_abandonment <= 60, false)::INT AS rule
  FROM curated JOIN newest_score USING (lead_id) WHERE completed_purchase IS NOT NULL
), ordered AS (
  SELECT a, y, count(*) OVER (PARTITION BY a) AS n,
         row_number() OVER (PARTITION BY a ORDER BY CASE a WHEN 1 THEN rule WHEN 2 THEN probability ELSE 0 END DESC, h) AS place
  FROM leads
), arms AS (
  SELECT a, arm, count(n) AS leads, count(*) FILTER (place <= n // 5) AS called, count(*) FILTER (place <= n // 5 AND y = 1) AS buyers
  FROM (VALUES (0, 'control'), (1, 'heuristic'), (2, 'model')) AS names(a, arm) LEFT JOIN ordered USING (a) GROUP BY a, arm
), rates AS (
  SELECT *, buyers / nullif(called, 0) AS c, c * (1 - c) / nullif(called, 0) AS v FROM arms
), base AS (
  SELECT avg(completed_purchase::DOUBLE) AS b, least(b * 1.2::DOUBLE, 1) AS q,
         ceil(7.84::DOUBLE * (b * (1 - b) + q * (1 - q)) / nullif((q - b) * (q - b), 0))::BIGINT AS needed
  FROM curated WHERE completed_purchase IS NOT NULL
), compared AS (
  SELECT r.*, needed, k.called AS control_called, CASE WHEN r.a > 0 THEN r.c - k.c END AS d, 1.96 * sqrt(r.v + k.v) AS m
  FROM rates r CROSS JOIN base CROSS JOIN (SELECT called, c, v FROM rates WHERE a = 0) k
)
SELECT arm, leads, called, buyers, c AS conversion, d AS difference, d - m AS ci_low, d + m AS ci_high, needed AS needed_calls,
       CASE WHEN a > 0 THEN coalesce(called >= needed AND control_called >= needed AND (d - m > 0 OR d + m < 0), false) END AS conclusive
FROM compared

WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), newest_score AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY predicted_at DESC, score_id DESC) AS rn
    FROM score_history) WHERE rn = 1
),
latest AS (
  SELECT s.lead_id, s.model_version, s.probability, s.score, s.scored_at_age_minutes, s.predicted_at,
         s.batch_id, c.created_at AS lead_created_at, c.product_type, c.channel,
         CAST(c.expected_margin AS DOUBLE) AS expected_margin, c.minutes_since_abandonment,
         c.completed_purchase
  FROM newest_score s JOIN curated c USING (lead_id)
), scored AS (SELECT lead_id, completed_purchase AS y, probability AS s, coalesce(expected_margin, 0) AS m FROM latest WHERE completed_purchase IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY s DESC, lead_id) AS rn FROM scored),
t AS (SELECT count(*) AS n, sum(y) AS total, sum(CASE WHEN y = 1 THEN m ELSE 0 END) AS total_m FROM r),
ks AS (SELECT unnest([250, 500, 1000, 2500]) AS k),
c AS (SELECT k, sum(CASE WHEN rn <= k THEN y ELSE 0 END) AS caught, sum(CASE WHEN rn <= k AND y = 1 THEN m ELSE 0 END) AS caught_m FROM ks, r GROUP BY k)
SELECT CAST(c.k AS INTEGER) AS k, caught / k AS precision, CASE WHEN total > 0 THEN caught / total ELSE 0 END AS recall,
  CASE WHEN total > 0 THEN (caught / k) / (total / n) ELSE 0 END AS lift,
  CASE WHEN total_m <> 0 THEN caught_m / total_m ELSE 0 END AS margin_capture
FROM c, t WHERE c.k <= t.n ORDER BY k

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
t AS (SELECT count(*) AS n, coalesce(sum(y), 0) AS total FROM r),
steps AS (SELECT range AS i FROM range(50)),
j AS (SELECT i, least(floor(n * (i + 1) / 50), n - 1) AS j, n, total FROM steps, t)
SELECT round((i + 1) / 50.0, 4) AS depth,
  round((SELECT coalesce(sum(y), 0) FROM r WHERE rn <= j.j + 1) / CASE WHEN total = 0 THEN 1 ELSE total END, 4) AS captured
FROM j ORDER BY depth

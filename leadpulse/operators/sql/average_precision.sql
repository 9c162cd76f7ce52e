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
g AS (SELECT s, sum(y) AS pos, count(*) - sum(y) AS neg FROM scored GROUP BY s),
c AS (SELECT *, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM g)
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * cp / (cp + cn)) / sum(pos) END AS pr_auc, CAST(sum(pos) + sum(neg) AS BIGINT) AS n FROM c

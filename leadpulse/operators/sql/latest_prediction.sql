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
)
SELECT * FROM latest

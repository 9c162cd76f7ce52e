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
), clock AS (SELECT max(created_at) AS now FROM lead_rows),
aged AS (
  SELECT l.*, l.minutes_since_abandonment
         + greatest((epoch_us(k.now) - epoch_us(l.lead_created_at)) / 60000000.0, 0) AS current_age_minutes
  FROM latest l, clock k
),
decayed AS (
  SELECT *, least(greatest(current_age_minutes - 360, 0), 1080) AS excess_minutes,
         current_age_minutes > 360 AS is_stale,
         CASE WHEN probability <> 1 THEN probability / (1 - probability) END
           * pow(0.778, least(greatest(current_age_minutes - 360, 0), 1080) / 60.0) AS o
  FROM aged WHERE current_age_minutes <= 1440
),
valued AS (
  SELECT *, o / (1 + o) AS decayed_probability, o / (1 + o) * coalesce(expected_margin, 0) AS expected_value
  FROM decayed
),
queue AS (
  SELECT lead_id, model_version, probability, expected_margin, product_type, channel, completed_purchase,
         current_age_minutes, excess_minutes, is_stale, decayed_probability, expected_value,
         row_number() OVER (ORDER BY expected_value DESC NULLS FIRST, lead_id) AS priority_rank,
         CASE WHEN pr >= 0.95 THEN 'P1' WHEN pr >= 0.80 THEN 'P2' WHEN pr >= 0.50 THEN 'P3' ELSE 'P4' END
           AS priority_tier
  FROM (SELECT *, percent_rank() OVER (ORDER BY expected_value ASC NULLS LAST) AS pr FROM valued)
)
SELECT * FROM queue

WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), clock AS (SELECT max(created_at) AS now FROM lead_rows),
version AS (SELECT version FROM model_registry WHERE is_active),
last AS (SELECT * EXCLUDE (rn) FROM (SELECT s.*, row_number() OVER (PARTITION BY lead_id ORDER BY predicted_at DESC, score_id DESC) AS rn
  FROM score_history s WHERE model_version = (SELECT version FROM version)) WHERE rn = 1),
wl AS (SELECT c.*, least(c.minutes_since_abandonment + greatest((epoch_us(k.now) - epoch_us(c.created_at)) / 60000000.0, 0), 360) AS target_age_minutes,
    l.scored_at_age_minutes AS last_scored_age_minutes
  FROM curated c CROSS JOIN clock k LEFT JOIN last l USING (lead_id)
  WHERE c.created_at >= k.now - INTERVAL 24 HOUR)
SELECT lead_id, target_age_minutes AS minutes_since_abandonment,
  days_to_policy_expiry - (target_age_minutes - minutes_since_abandonment) / 1440.0 AS days_to_policy_expiry,
  target_age_minutes - minutes_since_abandonment AS elapsed_minutes FROM wl
WHERE last_scored_age_minutes IS NULL OR last_scored_age_minutes < target_age_minutes - 0.5

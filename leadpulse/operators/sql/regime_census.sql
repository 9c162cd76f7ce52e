WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), clock AS (SELECT max(created_at) AS now FROM lead_rows),
a AS (SELECT minutes_since_abandonment + (epoch_us(k.now) - epoch_us(c.created_at)) / 60000000.0 AS age FROM curated c, clock k)
SELECT r.regime, CAST(r.leads AS BIGINT) AS leads, r.leads / (SELECT count(*) FROM a) AS share FROM (
  SELECT 'inside support' AS regime, count(*) FILTER (WHERE age <= 360) AS leads FROM a
  UNION ALL SELECT 'past support', count(*) FILTER (WHERE age > 360 AND age <= 1440) FROM a
  UNION ALL SELECT 'past horizon', count(*) FILTER (WHERE age > 1440) FROM a) r

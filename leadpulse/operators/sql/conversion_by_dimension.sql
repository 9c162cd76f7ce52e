WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
)
SELECT 'channel' AS dimension, channel AS label, count(*) AS leads, avg(completed_purchase::DOUBLE) AS conversion
FROM curated WHERE completed_purchase IS NOT NULL GROUP BY channel HAVING count(*) >= 40 ORDER BY conversion DESC

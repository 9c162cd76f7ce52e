WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), train AS (SELECT * FROM curated WHERE completed_purchase IS NOT NULL AND created_at < (SELECT max(ingested_at) FROM lead_rows) - INTERVAL 7 DAY),
split AS (SELECT t.*, CASE WHEN created_at >= n.newest - INTERVAL 28 DAY THEN 'holdout' WHEN created_at >= n.newest - INTERVAL 56 DAY THEN 'validation' ELSE 'train' END AS split
  FROM train t, (SELECT max(created_at) AS newest FROM train) n)
SELECT completed_purchase, count(*) AS rows, (SELECT count(*) FROM split WHERE split = 'train') / (2.0 * count(*)) AS weight
FROM split WHERE split = 'train' GROUP BY 1 ORDER BY 1

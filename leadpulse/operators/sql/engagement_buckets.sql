WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), k AS (SELECT * FROM curated WHERE completed_purchase IS NOT NULL)
SELECT column_name, bucket, count(*) AS leads, avg(y::DOUBLE) AS conversion FROM (
  SELECT 'offer_views_last_7d' AS column_name, CAST(least(offer_views_last_7d, 6) AS INTEGER) AS bucket, completed_purchase AS y FROM k
  UNION ALL
  SELECT 'sessions_last_7d', CAST(least(sessions_last_7d, 6) AS INTEGER), completed_purchase FROM k)
GROUP BY 1, 2 HAVING count(*) >= 100 ORDER BY 1, 2

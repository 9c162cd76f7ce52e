WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
)
SELECT CASE WHEN d < 0 THEN 'expired' WHEN d < 4 THEN '0-3' WHEN d < 8 THEN '4-7' WHEN d < 14 THEN '8-13'
            WHEN d < 20 THEN '14-19' WHEN d < 28 THEN '20-27' ELSE '28+' END AS bucket,
       min(d) AS sort_key, count(*) AS leads, avg(completed_purchase::DOUBLE) AS conversion
FROM (SELECT days_to_policy_expiry AS d, completed_purchase FROM curated WHERE completed_purchase IS NOT NULL)
GROUP BY 1 ORDER BY 2

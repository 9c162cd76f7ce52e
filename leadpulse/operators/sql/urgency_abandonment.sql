WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
)
SELECT CAST(CASE WHEN minutes_since_abandonment < 0 THEN -40 WHEN minutes_since_abandonment >= 360 THEN 360
            ELSE 40 * floor(minutes_since_abandonment / 40) END AS INTEGER) AS bucket,
       count(*) AS leads, avg(completed_purchase::DOUBLE) AS conversion
FROM curated WHERE completed_purchase IS NOT NULL GROUP BY 1 ORDER BY 1 NULLS LAST

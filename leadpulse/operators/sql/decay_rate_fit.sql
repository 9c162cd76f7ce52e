WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
bins AS (
  SELECT floor(minutes_since_abandonment / 15) * 15 AS bin, count(*) AS n, avg(CAST(completed_purchase AS DOUBLE)) AS rate
  FROM curated
  WHERE completed_purchase IS NOT NULL AND minutes_since_abandonment >= 0 AND minutes_since_abandonment < 360
  GROUP BY 1 HAVING count(*) > 200 AND avg(CAST(completed_purchase AS DOUBLE)) > 0
),
sums AS (
  SELECT count(*) AS bins_used, sum(n) AS s, sum(n * (bin + 7.5)) AS sx, sum(n * ln(rate)) AS sy,
         sum(n * (bin + 7.5) * (bin + 7.5)) AS sxx, sum(n * (bin + 7.5) * ln(rate)) AS sxy
  FROM bins
),
fit AS (
  SELECT bins_used, CASE WHEN bins_used >= 2 AND s * sxx - sx * sx <> 0
                         THEN (s * sxy - sx * sy) / (s * sxx - sx * sx) END AS slope
  FROM sums
)
SELECT bins_used, slope, exp(60 * slope) AS rate_per_hour FROM fit

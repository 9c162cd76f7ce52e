WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), b AS (
  SELECT CASE WHEN m > 0 AND m <= 60 THEN 60 WHEN m > 60 AND m <= 120 THEN 120 WHEN m > 120 AND m <= 180 THEN 180
              WHEN m > 180 AND m <= 240 THEN 240 WHEN m > 240 AND m <= 300 THEN 300 WHEN m > 300 AND m <= 359 THEN 359
              WHEN m > 359 AND m <= 360 THEN 360 END AS band_upper, y
  FROM (SELECT minutes_since_abandonment AS m, completed_purchase AS y FROM curated))
SELECT CAST(band_upper AS INTEGER) AS band_upper, count(y) AS n, avg(y::DOUBLE) AS rate FROM b WHERE band_upper IS NOT NULL GROUP BY 1 ORDER BY 1

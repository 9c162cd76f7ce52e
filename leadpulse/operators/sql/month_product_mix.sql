WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), m AS (
  SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, product_type FROM curated WHERE product_type IS NOT NULL)
SELECT month, product_type, count(*) AS leads, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share_pct
FROM m GROUP BY 1, 2 ORDER BY 1, 2

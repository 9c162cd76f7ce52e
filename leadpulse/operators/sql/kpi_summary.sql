WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
)
SELECT count(*) AS leads, avg(completed_purchase::DOUBLE) AS conversion, CAST(sum(completed_purchase) AS BIGINT) AS converters,
       CAST(sum(CASE WHEN completed_purchase = 1 THEN expected_margin END) AS DECIMAL(24,2)) AS margin_won
FROM curated WHERE completed_purchase IS NOT NULL

WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), r AS (SELECT product_type, CAST(price AS DOUBLE) AS price,
   CASE WHEN expected_margin IS NOT NULL AND price IS NOT NULL AND price <> 0 THEN CAST(expected_margin AS DOUBLE) / CAST(price AS DOUBLE) * 100 END AS ratio
   FROM curated WHERE product_type IS NOT NULL)
SELECT product_type, avg(ratio) AS ratio_mean, stddev_samp(ratio) AS ratio_std, quantile_cont(price, 0.5) AS price_median
FROM r GROUP BY 1 ORDER BY 1

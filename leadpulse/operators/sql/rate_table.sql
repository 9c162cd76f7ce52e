WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
-- conversion by decile bin of minutes since abandonment; groups of at least 100 known outcomes
base AS (SELECT avg(completed_purchase) AS base FROM curated),
rows_ AS (
  SELECT CAST(minutes_since_abandonment AS DOUBLE) AS v, completed_purchase AS y
  FROM curated WHERE minutes_since_abandonment IS NOT NULL
),
edges AS (SELECT list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM rows_),
binned AS (SELECT greatest(len(list_filter(e, lambda x: x < v)) - 1, 0) AS bin_index, y, e FROM rows_, edges),
agg AS (SELECT bin_index, count(y) AS n, avg(y) AS rate, any_value(e) AS e FROM binned GROUP BY bin_index)
SELECT 'minutes_since_abandonment' AS column_name, CAST(bin_index AS INT) AS bin_index, CAST(NULL AS VARCHAR) AS label,
       e[bin_index + 1] AS bin_low, e[bin_index + 2] AS bin_high, n, rate, rate / base AS lift
FROM agg, base WHERE n >= 100

WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), newest_score AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY predicted_at DESC, score_id DESC) AS rn
    FROM score_history) WHERE rn = 1
),
latest AS (
  SELECT s.lead_id, s.model_version, s.probability, s.score, s.scored_at_age_minutes, s.predicted_at,
         s.batch_id, c.created_at AS lead_created_at, c.product_type, c.channel,
         CAST(c.expected_margin AS DOUBLE) AS expected_margin, c.minutes_since_abandonment,
         c.completed_purchase
  FROM newest_score s JOIN curated c USING (lead_id)
), scored AS (SELECT lead_id, completed_purchase AS y, probability AS s, coalesce(expected_margin, 0) AS m FROM latest WHERE completed_purchase IS NOT NULL),
e AS (SELECT list_sort(list_distinct([quantile_cont(s, 0/12), quantile_cont(s, 1/12), quantile_cont(s, 2/12), quantile_cont(s, 3/12),
  quantile_cont(s, 4/12), quantile_cont(s, 5/12), quantile_cont(s, 6/12), quantile_cont(s, 7/12), quantile_cont(s, 8/12),
  quantile_cont(s, 9/12), quantile_cont(s, 10/12), quantile_cont(s, 11/12), quantile_cont(s, 12/12)])) AS edges FROM scored),
b AS (SELECT least(greatest(len(list_filter(edges, lambda x: x <= s)) - 1, 0), len(edges) - 2) AS bucket, s, y FROM scored, e)
SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS leads, round(avg(s), 5) AS predicted, round(avg(y::DOUBLE), 5) AS observed
FROM b GROUP BY bucket HAVING count(*) >= 20 ORDER BY bucket

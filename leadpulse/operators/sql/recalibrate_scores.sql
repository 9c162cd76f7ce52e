-- The least-squares never-falling fit at a value is the largest, over all starts up to it, of the
-- smallest mean from that start to any end from it on.
WITH curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), known AS (
  SELECT lead_id, completed_purchase AS y FROM curated
  WHERE completed_purchase IS NOT NULL
    AND created_at < (SELECT max(ingested_at) FROM lead_rows) - INTERVAL 7 DAY
), scored AS (
  SELECT lead_id, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY predicted_at DESC, score_id DESC) AS rn
    FROM score_history WHERE model_version IN (SELECT version FROM model_registry WHERE is_active)) WHERE rn = 1
), points AS (
  SELECT probability, count(*) AS leads, sum(y) AS ones FROM scored JOIN known USING (lead_id) GROUP BY probability
), sums AS (
  SELECT *, row_number() OVER (ORDER BY probability) AS i,
         sum(leads) OVER (ORDER BY probability) AS n, sum(ones) OVER (ORDER BY probability) AS s FROM points
), means AS (
  SELECT a.i AS start, b.i AS stop, (b.s - a.s + a.ones) / (b.n - a.n + a.leads) AS mean
  FROM sums a JOIN sums b ON b.i >= a.i
), least_from AS (
  SELECT start, stop, min(mean) OVER (PARTITION BY start ORDER BY stop DESC) AS low FROM means
), fit AS (
  SELECT stop AS i, max(low) AS recalibrated FROM least_from GROUP BY stop
)
SELECT probability, CAST(leads AS BIGINT) AS leads, ones / leads AS observed, recalibrated FROM sums JOIN fit USING (i)

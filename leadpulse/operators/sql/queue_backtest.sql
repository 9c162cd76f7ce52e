WITH moments AS (
  SELECT unnest(generate_series(date_trunc('day', min(predicted_at)) + INTERVAL 1 DAY, max(predicted_at), INTERVAL 1 DAY)) AS t
  FROM score_history
), lead_then AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.t, r.*, row_number() OVER (PARTITION BY m.t, r.lead_id ORDER BY r.created_at DESC, r.row_id DESC) AS rn
    FROM moments m JOIN lead_rows r ON r.created_at <= m.t) WHERE rn = 1
), score_then AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.t, s.lead_id, s.probability,
           row_number() OVER (PARTITION BY m.t, s.lead_id ORDER BY s.predicted_at DESC, s.score_id DESC) AS rn
    FROM moments m JOIN score_history s ON s.predicted_at <= m.t) WHERE rn = 1
), outcome AS (
  SELECT lead_id, completed_purchase AS y FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
), aged AS (
  SELECT t, lead_id, probability, y, coalesce(CAST(expected_margin AS DOUBLE), 0) AS m,
         coalesce(visited_offer_page = 1, false)::INT + coalesce(has_previous_purchase = 1, false)::INT
           + coalesce(days_to_policy_expiry <= 7, false)::INT + coalesce(minutes_since_abandonment <= 60, false)::INT AS rule,
         minutes_since_abandonment + (epoch_us(t) - epoch_us(created_at)) / 60000000.0 AS age
  FROM lead_then JOIN score_then USING (t, lead_id) JOIN outcome USING (lead_id)
), valued AS (
  SELECT *, o / (1 + o) * m AS ev FROM (
    SELECT *, CASE WHEN probability <> 1 THEN probability / (1 - probability) END
      * pow(0.778, least(greatest(age - 360, 0), 1080) / 60.0) AS o
    FROM aged WHERE age <= 1440)
), tiered AS (
  SELECT *, percent_rank() OVER (PARTITION BY t ORDER BY ev ASC NULLS LAST) >= 0.80 AS called,
         row_number() OVER (PARTITION BY t ORDER BY rule DESC, lead_id) AS rule_place
  FROM valued
), counted AS (
  SELECT *, count(*) FILTER (called) OVER (PARTITION BY t) AS calls FROM tiered
)
SELECT t AS replayed_at, count(lead_id) AS queued, count(*) FILTER (called) AS called, count(y) AS judged,
       count(*) FILTER (y = 1) AS buyers, count(*) FILTER (y = 1 AND called) AS called_buyers,
       count(*) FILTER (y = 1 AND rule_place <= calls) AS rule_buyers,
       coalesce(sum(m) FILTER (y = 1), 0) AS margin, coalesce(sum(m) FILTER (y = 1 AND called), 0) AS called_margin
FROM moments LEFT JOIN counted USING (t) GROUP BY t

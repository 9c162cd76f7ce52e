-- tumbling five-minute windows of prediction time, aligned to the epoch (UTC)
WITH w AS (
  SELECT CAST(floor(epoch_us(predicted_at) / 300000000) AS BIGINT) * 300000000 AS start_us, *
  FROM score_history
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       count(*) AS scores, count(DISTINCT lead_id) AS leads, avg(probability) AS mean_probability,
       max(probability) AS max_probability, count(DISTINCT model_version) AS versions
FROM w GROUP BY start_us

WITH arrivals AS (
  SELECT lead_id, min(created_at) AS arrived FROM lead_rows GROUP BY lead_id
  HAVING min(created_at) >= (SELECT min(predicted_at) FROM score_history)
), waits AS (
  SELECT a.lead_id, arrived, (epoch_us(min(predicted_at)) - epoch_us(arrived)) / 6e7 AS wait
  FROM arrivals a LEFT JOIN score_history s ON s.lead_id = a.lead_id AND predicted_at >= arrived GROUP BY a.lead_id, arrived
), states AS (
  SELECT arrived, wait, CASE WHEN wait <= 1440 THEN 'scored'
    WHEN wait IS NULL AND arrived > (SELECT max(predicted_at) FROM score_history) - INTERVAL 24 HOUR THEN 'pending' ELSE 'missed' END AS state
  FROM waits
)
SELECT date_trunc('hour', arrived) AS arrival_hour, count(*) AS leads, count(*) FILTER (wait <= 5) AS on_time,
       count(*) FILTER (state = 'scored') AS scored, count(*) FILTER (state = 'pending') AS pending, count(*) FILTER (state = 'missed') AS missed,
       avg(wait) FILTER (state = 'scored') AS mean_wait_minutes, max(wait) FILTER (state = 'scored') AS max_wait_minutes
FROM states GROUP BY 1

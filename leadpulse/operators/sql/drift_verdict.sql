WITH r AS (SELECT mean_probability FROM monitor_snaps ORDER BY captured_at DESC, snapshot_id DESC LIMIT 50),
s AS (SELECT count(mean_probability) AS runs, (max(mean_probability) - min(mean_probability)) / avg(mean_probability) AS sp FROM r)
SELECT runs, CASE WHEN runs >= 2 THEN sp END AS relative_spread, CASE WHEN runs < 2 THEN true ELSE sp < 0.05 END AS ok,
  CASE WHEN runs < 2 THEN 'not enough runs' WHEN sp < 0.05 THEN 'stable across ' || runs || ' runs'
       ELSE 'moved ' || CAST(round(sp * 100) AS BIGINT) || '% across runs' END AS label FROM s

SELECT run_id, job_name, status, "trigger", started_at, finished_at, duration_ms, rows_processed, detail, error
FROM run_log ORDER BY started_at DESC, run_id DESC LIMIT 25

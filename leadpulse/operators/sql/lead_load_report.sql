SELECT count(*) AS total_rows, count(DISTINCT lead_id) AS distinct_leads,
       count(*) - count(DISTINCT lead_id) AS duplicate_ids FROM lead_rows

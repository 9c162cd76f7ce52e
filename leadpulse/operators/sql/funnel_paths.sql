WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
)
SELECT visited_offer_page, has_previous_purchase, incoming_call_last_24h,
       grouping(visited_offer_page) = 1 AS visited_all, grouping(has_previous_purchase) = 1 AS previous_all,
       grouping(incoming_call_last_24h) = 1 AS call_all, count(*) AS leads,
       CAST(sum(completed_purchase) AS BIGINT) AS buyers, avg(completed_purchase::DOUBLE) AS conversion
FROM curated WHERE visited_offer_page IS NOT NULL AND has_previous_purchase IS NOT NULL AND incoming_call_last_24h IS NOT NULL
GROUP BY CUBE (visited_offer_page, has_previous_purchase, incoming_call_last_24h)

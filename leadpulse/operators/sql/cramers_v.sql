WITH -- newest row per lead: latest created_at, then largest row_id
curated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, row_id DESC) AS rn
    FROM lead_rows) WHERE rn = 1
),
cpos AS (SELECT * FROM (VALUES ('product_type', 0), ('channel', 1), ('device', 2), ('payment_type', 3), ('insurance_company', 4), ('partner', 5), ('city', 6)) t(col, pos)),
long AS (
  UNPIVOT (SELECT lead_id, coalesce(product_type, '?') AS product_type, coalesce(channel, '?') AS channel, coalesce(device, '?') AS device, coalesce(payment_type, '?') AS payment_type, coalesce(insurance_company, '?') AS insurance_company, coalesce(partner, '?') AS partner, coalesce(city, '?') AS city FROM curated) ON product_type, channel, device, payment_type, insurance_company, partner, city INTO NAME col VALUE level
),
pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, a.level AS la, b.level AS lb
  FROM long a JOIN long b USING (lead_id)
  JOIN cpos pa ON pa.col = a.col JOIN cpos pb ON pb.col = b.col
  WHERE pa.pos < pb.pos
),
obs AS (SELECT col_a, col_b, la, lb, count(*) AS o FROM pairs GROUP BY ALL),
rt AS (SELECT col_a, col_b, la, sum(o) AS r FROM obs GROUP BY ALL),
ct AS (SELECT col_a, col_b, lb, sum(o) AS c FROM obs GROUP BY ALL),
shape AS (
  SELECT col_a, col_b, sum(o) AS n, count(DISTINCT la) AS levels_a, count(DISTINCT lb) AS levels_b
  FROM obs GROUP BY ALL
),
-- every cell of each table, unobserved cells as zero
cells AS (
  SELECT rt.col_a, rt.col_b, rt.r * ct.c / s.n AS e, coalesce(o.o, 0) AS o,
         s.levels_a = 2 AND s.levels_b = 2 AS two_by_two
  FROM rt JOIN ct USING (col_a, col_b) JOIN shape s USING (col_a, col_b)
  LEFT JOIN obs o ON o.col_a = rt.col_a AND o.col_b = rt.col_b AND o.la = rt.la AND o.lb = ct.lb
),
chi AS (
  SELECT col_a, col_b,
         sum(pow(abs(o - e) - CASE WHEN two_by_two THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) AS chi2
  FROM cells GROUP BY ALL
)
SELECT s.col_a, s.col_b, CAST(levels_a AS INT) AS levels_a, CAST(levels_b AS INT) AS levels_b,
       CASE WHEN least(levels_a, levels_b) - 1 > 0
            THEN sqrt(chi2 / (n * (least(levels_a, levels_b) - 1))) ELSE 0 END AS v
FROM shape s JOIN chi USING (col_a, col_b)

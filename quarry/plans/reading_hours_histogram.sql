-- Twenty equal-width bins of reading hours per city, empty bins included.
WITH dedup AS (
    SELECT row_no, city, puid, hours
    FROM (SELECT *, row_number() OVER (PARTITION BY puid ORDER BY row_no) AS rn FROM reader_hours)
    WHERE rn = 1
),
src AS (SELECT * FROM dedup),
rng AS (
    SELECT city, min(hours) AS mn, max(hours) AS mx, (max(hours) - min(hours)) / 20.0 AS w
    FROM src WHERE hours IS NOT NULL GROUP BY ALL
),
guess AS (
    SELECT s.city, s.hours AS v, r.mn, r.mx, r.w,
           CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((s.hours - r.mn) / r.w) AS INTEGER) + 1, 20) END AS b0
    FROM src s JOIN rng r ON r.city = s.city
),
assigned AS (
    SELECT city, CASE WHEN w = 0 THEN 1
                WHEN b0 > 1 AND v < mn + (b0 - 1) * w THEN b0 - 1
                WHEN b0 < 20 AND v >= mn + b0 * w THEN b0 + 1
                ELSE b0 END AS bin
    FROM guess
),
counts AS (SELECT city, bin, count(*) AS rows FROM assigned GROUP BY ALL),
spine AS (
    SELECT r.city, CAST(b.bin AS INTEGER) AS bin,
           CASE WHEN r.w = 0 THEN r.mn ELSE r.mn + (b.bin - 1) * r.w END AS lo,
           CASE WHEN r.w = 0 THEN r.mn WHEN b.bin >= 20 THEN r.mx ELSE r.mn + b.bin * r.w END AS hi
    FROM rng r, range(1, 20 + 1) AS b(bin)
)
SELECT s.city, s.bin, s.lo, s.hi, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM spine s LEFT JOIN counts c ON c.bin = s.bin AND c.city = s.city

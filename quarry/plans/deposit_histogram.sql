-- Fifty equal-width bins of deposit amounts in the history log, empty bins included.
WITH src AS (SELECT amount FROM app_events WHERE amount IS NOT NULL),
rng AS (
    SELECT min(amount) AS mn, max(amount) AS mx, (max(amount) - min(amount)) / 50.0 AS w
    FROM src WHERE amount IS NOT NULL
),
guess AS (
    SELECT s.amount AS v, r.mn, r.mx, r.w,
           CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((s.amount - r.mn) / r.w) AS INTEGER) + 1, 50) END AS b0
    FROM src s, rng r
),
assigned AS (
    SELECT CASE WHEN w = 0 THEN 1
                WHEN b0 > 1 AND v < mn + (b0 - 1) * w THEN b0 - 1
                WHEN b0 < 50 AND v >= mn + b0 * w THEN b0 + 1
                ELSE b0 END AS bin
    FROM guess
),
counts AS (SELECT bin, count(*) AS rows FROM assigned GROUP BY bin),
spine AS (
    SELECT CAST(b.bin AS INTEGER) AS bin,
           CASE WHEN r.w = 0 THEN r.mn ELSE r.mn + (b.bin - 1) * r.w END AS lo,
           CASE WHEN r.w = 0 THEN r.mn WHEN b.bin >= 50 THEN r.mx ELSE r.mn + b.bin * r.w END AS hi
    FROM rng r, range(1, 50 + 1) AS b(bin)
)
SELECT s.bin, s.lo, s.hi, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM spine s LEFT JOIN counts c ON c.bin = s.bin 

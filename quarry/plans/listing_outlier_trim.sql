-- Flats surviving strict discrete-percentile bounds computed over the whole flats table.
WITH ranked AS (
    SELECT 'total_area' AS col, CAST(total_area AS DOUBLE) AS v, row_number() OVER (ORDER BY total_area) AS rn,
           count(*) OVER () AS n FROM flats WHERE total_area IS NOT NULL
    UNION ALL
    SELECT 'rooms', CAST(rooms AS DOUBLE), row_number() OVER (ORDER BY rooms), count(*) OVER () FROM flats WHERE rooms IS NOT NULL
    UNION ALL
    SELECT 'balcony', CAST(balcony AS DOUBLE), row_number() OVER (ORDER BY balcony), count(*) OVER () FROM flats WHERE balcony IS NOT NULL
    UNION ALL
    SELECT 'ceiling_height', ceiling_height, row_number() OVER (ORDER BY ceiling_height), count(*) OVER () FROM flats WHERE ceiling_height IS NOT NULL
),
bounds AS (
    SELECT
        max(v) FILTER (WHERE col = 'total_area' AND rn = greatest(ceil(CAST(0.99 AS DECIMAL(18, 6)) * n), 1)) AS area_hi,
        max(v) FILTER (WHERE col = 'rooms' AND rn = greatest(ceil(CAST(0.99 AS DECIMAL(18, 6)) * n), 1)) AS rooms_hi,
        max(v) FILTER (WHERE col = 'balcony' AND rn = greatest(ceil(CAST(0.99 AS DECIMAL(18, 6)) * n), 1)) AS balcony_hi,
        max(v) FILTER (WHERE col = 'ceiling_height' AND rn = greatest(ceil(CAST(0.01 AS DECIMAL(18, 6)) * n), 1)) AS ceiling_lo,
        max(v) FILTER (WHERE col = 'ceiling_height' AND rn = greatest(ceil(CAST(0.99 AS DECIMAL(18, 6)) * n), 1)) AS ceiling_hi
    FROM ranked
)
SELECT f.*
FROM flats f, bounds b
WHERE f.total_area < b.area_hi
  AND (f.rooms IS NULL OR f.rooms < b.rooms_hi)
  AND (f.balcony IS NULL OR f.balcony < b.balcony_hi)
  AND (f.ceiling_height IS NULL OR (f.ceiling_height > b.ceiling_lo AND f.ceiling_height < b.ceiling_hi))

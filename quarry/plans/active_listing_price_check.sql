-- Every flat still on sale against removed listings of the same place name and room count.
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
),
trimmed AS (
SELECT f.*
FROM flats f, bounds b
WHERE f.total_area < b.area_hi
  AND (f.rooms IS NULL OR f.rooms < b.rooms_hi)
  AND (f.balcony IS NULL OR f.balcony < b.balcony_hi)
  AND (f.ceiling_height IS NULL OR (f.ceiling_height > b.ceiling_lo AND f.ceiling_height < b.ceiling_hi))
),
listings AS (
    SELECT t.id, c.city, p.type,
           CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'ЛенОбл' END AS region,
           CASE WHEN a.days_exposition IS NULL THEN 'активное'
                WHEN a.days_exposition BETWEEN 1 AND 30 THEN 'до месяца'
                WHEN a.days_exposition BETWEEN 31 AND 90 THEN 'до трех месяцев'
                WHEN a.days_exposition BETWEEN 91 AND 180 THEN 'до полугода'
                ELSE 'более полугода' END AS band,
           a.first_day_exposition, a.days_exposition, a.last_price,
           CASE WHEN t.total_area <> 0 THEN a.last_price / t.total_area END AS price_per_m2,
           t.total_area, t.living_area, t.kitchen_area, t.rooms, t.balcony, t.ceiling_height, t.floors_total,
           t.parks_around3000, t.ponds_around3000
    FROM trimmed t
    JOIN advertisement a ON a.id = t.id
    JOIN place_type p ON p.type_id = t.type_id
    JOIN city c ON c.city_id = t.city_id
),
typical AS (
    SELECT city, rooms, count(*) AS comparables, quantile_cont(price_per_m2, 0.5) AS typical_price_per_m2
    FROM listings WHERE days_exposition IS NOT NULL GROUP BY city, rooms
)
SELECT l.id, l.city, l.rooms, l.price_per_m2, coalesce(t.comparables, 0) AS comparables, t.typical_price_per_m2,
       l.price_per_m2 / nullif(t.typical_price_per_m2, 0) AS price_ratio
FROM listings l LEFT JOIN typical t ON t.city = l.city AND t.rooms = l.rooms
WHERE l.days_exposition IS NULL

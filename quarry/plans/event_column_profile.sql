-- Per column of the history log: Spark SQL type name, rows, non-null count and fill rate.
WITH c AS (
    SELECT count(*) AS n, count(user_id) AS c1, count(country_code) AS c2, count(platform) AS c3, count(first_ts) AS c4,
           count(first_dt) AS c5, count(event_ts) AS c6, count(event_name) AS c7, count(amount) AS c8,
           count(asset) AS c9, count(risk_level) AS c10
    FROM app_events
),
cols AS (
    SELECT * FROM (VALUES ('user_id', 'string', 1), ('country_code', 'string', 2), ('platform', 'string', 3),
                          ('first_ts', 'timestamp_ntz', 4), ('first_dt', 'date', 5), ('event_ts', 'timestamp_ntz', 6),
                          ('event_name', 'string', 7), ('amount', 'double', 8), ('asset', 'string', 9),
                          ('risk_level', 'string', 10)) AS v(column_name, data_type, pos)
)
SELECT column_name, data_type, CAST(n AS BIGINT) AS rows,
       CAST(CASE pos WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 WHEN 6 THEN c6
                     WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 ELSE c10 END AS BIGINT) AS non_null,
       CAST(CASE pos WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 WHEN 6 THEN c6
                     WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 ELSE c10 END AS DOUBLE) / n AS fill_rate
FROM cols, c

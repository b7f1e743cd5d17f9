-- Users present in more than one arm of the same experiment.
SELECT ab_test, user_id, CAST(count(DISTINCT "group") AS BIGINT) AS arms, CAST(count(*) AS BIGINT) AS rows
FROM experiment_events GROUP BY ab_test, user_id HAVING count(DISTINCT "group") > 1

SELECT experiment_id,
       CAST(count(CASE WHEN outcome = 1 THEN 1 END) AS BIGINT) AS k,
       CAST(count(outcome) AS BIGINT) AS n
FROM taste_trials GROUP BY 1

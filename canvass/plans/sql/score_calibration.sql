WITH bins AS (
    SELECT campaign_id, least(floor(10 * score), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
        avg(response) AS response_rate, sum((score - response) ^ 2) AS squares
    FROM (SELECT DISTINCT * FROM contact_log WHERE score BETWEEN 0 AND 1 AND response IN (0, 1))
    GROUP BY ALL
)
SELECT * EXCLUDE (squares), sum(squares) OVER whole / sum(n) OVER whole AS brier_score,
    sum(n * abs(mean_score - response_rate)) OVER whole / sum(n) OVER whole AS calibration_error
FROM bins
WINDOW whole AS (PARTITION BY campaign_id)

-- The distinct logged rows with a usable score and label, and their children group.
SELECT DISTINCT *,
    CASE
        WHEN kidhome IS NULL OR teenhome IS NULL THEN 'Unknown'
        WHEN kidhome::BIGINT + teenhome > 0 THEN 'Children at home'
        ELSE 'No children at home'
    END AS group_name
FROM fold_scores
WHERE score BETWEEN 0 AND 1 AND response IN (0, 1)

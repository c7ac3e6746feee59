WITH files AS (
    SELECT file_name, count(*) AS line_count, string_agg(line_text || chr(10), '' ORDER BY line_no) AS body
    FROM snapshot_lines
    GROUP BY ALL
)
SELECT file_name, line_count, strlen(body) AS byte_count, sha256(body) AS sha256,
    (SELECT sha256(string_agg(sha256(body), '' ORDER BY file_name)) FROM files) AS dataset_sha256
FROM files

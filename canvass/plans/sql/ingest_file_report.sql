SELECT file_name, header_ok, count(verdict) AS data_lines,
    count(*) FILTER (verdict = 'under_bad_header') AS under_bad_header,
    count(*) FILTER (verdict = 'empty_lines') AS empty_lines,
    count(*) FILTER (verdict = 'wrong_width') AS wrong_width,
    count(*) FILTER (verdict = 'missing_id') AS missing_id,
    count(*) FILTER (verdict = 'bad_number') AS bad_number,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM judged_lines
GROUP BY ALL

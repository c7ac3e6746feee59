SELECT * EXCLUDE (line_no) FROM accepted_lines

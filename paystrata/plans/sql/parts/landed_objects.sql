SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc
FROM landing_lines
WHERE trim(raw_line, ' ') != ''

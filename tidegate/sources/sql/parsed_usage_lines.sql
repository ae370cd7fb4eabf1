-- Every non-empty line after a usage file's header, as good or bad.
SELECT file_name, snapshot_date,
       CASE WHEN good THEN split_part(line_text, chr(9), 1) END AS qid,
       CASE WHEN good THEN split_part(line_text, chr(9), 2)::BIGINT END AS usage_count,
       CASE WHEN NOT good THEN line_text END AS bad_line
FROM (SELECT *, regexp_full_match(line_text, '[^\t]+\t[0-9]{1,18}') AS good FROM usage_lines)
WHERE line_no > 1 AND line_text <> ''

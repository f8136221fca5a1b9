-- Data lines of both feeds split into fields, with the reason a line is rejected (NULL if accepted).
SELECT file_name, line_no, line, feed,
       list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
           THEN nullif(replace(regexp_extract(x, '^"((?:[^"]|"")*)"(.*)$', 1), '""', '"')
                       || regexp_extract(x, '^"((?:[^"]|"")*)"(.*)$', 2), '')
           ELSE nullif(x, '') END) AS f,
       CASE WHEN body = '' THEN 'blank'
            WHEN NOT regexp_full_match(body, '(?:"(?:[^"]|"")*"[^,]*|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"[^,]*|[^",][^,]*|))*') THEN 'open_quote'
            WHEN len(raw) < expected THEN 'too_few_fields'
            WHEN len(raw) > expected THEN 'too_many_fields' END AS reason
FROM (SELECT *, regexp_extract_all(',' || body, ',((?:"(?:[^"]|"")*"[^,]*|[^",][^,]*|))', 1) AS raw
      FROM (SELECT file_name, line_no, line,
                   CASE WHEN ends_with(file_name, '-street.csv') THEN 'street' ELSE 'outcomes' END AS feed,
                   CASE WHEN ends_with(file_name, '-street.csv') THEN 12 ELSE 10 END AS expected,
                   regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS body
            FROM feed_lines
            WHERE line_no > 1 AND (ends_with(file_name, '-street.csv') OR ends_with(file_name, '-outcomes.csv'))) cleaned) split

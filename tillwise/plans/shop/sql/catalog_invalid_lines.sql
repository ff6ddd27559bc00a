SELECT line_no, raw_line, CASE
    WHEN raw_line = '' THEN 'blank'
    WHEN raw_line LIKE 'id,%' THEN 'header'
    WHEN len(string_split(raw_line, ',')) < 10 THEN 'too_few_fields'
    WHEN len(string_split(raw_line, ',')) > 12 THEN 'too_many_fields'
    ELSE 'bad_id'
END AS defect
FROM shop_catalog_lines
WHERE NOT regexp_full_match(raw_line, '[0-9]{1,18}(,[^,]*){9,11}')

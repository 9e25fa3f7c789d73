-- Every data line of a known feed with its fields, and the reason if it is rejected.
SELECT feed, file_name, line_text,
    list_transform(texts, lambda text: nullif(text, '')) AS field,
    CASE
        WHEN len(texts) <> len(types) THEN 'field_count'
        WHEN NOT list_bool_and(list_transform(texts, lambda text, i: text = '' OR CASE types[i]
            WHEN 'text' THEN true
            WHEN 'int' THEN regexp_full_match(text, '[+-]?[0-9]+')
                AND try_cast(text AS INTEGER) IS NOT NULL
            WHEN 'bigint' THEN regexp_full_match(text, '[+-]?[0-9]+')
                AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                AND coalesce(year(try_cast(text AS DATE)) > 0, false)
            ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND coalesce(year(try_cast(text AS TIMESTAMP)) > 0, false)
        END)) THEN 'bad_value'
    END AS reason
FROM (SELECT *, string_split(line_text, ',') AS texts FROM feed_lines)
JOIN feed_layouts USING (feed)
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''

SELECT file_date, count(*) AS records, sum(8 - list_count(f))::BIGINT AS blank_fields,
       coalesce(sum(length(array_to_string(f, ''))), 0)::BIGINT AS characters,
       count(*) FILTER (contains(array_to_string(f, ''), chr(10))) AS multiline_records
FROM staged
GROUP BY ALL

WITH
-- include registries
result AS (
    SELECT list_name, raw_line, problem, count(*) AS copies
    FROM (
        SELECT list_name, raw_line, 'unreadable' AS problem
        FROM list_lines ANTI JOIN readable_lines USING (list_name, raw_line)
        UNION ALL
        SELECT list_name, raw_line, 'never_matches' FROM readable_lines
        WHERE list_name <> 'card_list' AND fields[1] <> lower(fields[1])
        UNION ALL
        SELECT list_name, raw_line, 'repeated_id' FROM readable_lines
        QUALIFY count(*) OVER (PARTITION BY replace(list_name, 'infrared', 'door'), fields[1]) > 1
    )
    GROUP BY ALL
)
FROM result

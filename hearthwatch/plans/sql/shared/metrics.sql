metrics AS (
    SELECT record_id, device_type_id, device_id, record_ts, metric, item ->> '$' AS metric_text,
        CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(item ->> '$', '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(item ->> '$' AS DOUBLE) END AS amount
    FROM (
        FROM (
            SELECT *, unnest(json_keys(body)) AS metric, unnest(body -> '$.*') AS item,
                generate_subscripts(json_keys(body), 1) AS place
            FROM (SELECT DISTINCT *, try_cast(data_json AS JSON) AS body FROM metric_records)
        )
        QUALIFY place = max(place) OVER (PARTITION BY record_id, metric)
    )
    WHERE json_type(item) <> 'NULL'
),

WITH counted AS (
    SELECT column_name, raw_text, count(*) AS cells
    FROM facility_feed UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), described AS (
    SELECT *, coalesce(raw_text IN ({{missing_tokens}}), true) AS is_missing,
        CASE WHEN regexp_full_match(raw_text, {{number_pattern}}) THEN raw_text END AS number,
        CASE column_name WHEN 'name' THEN 255 WHEN 'company' THEN 100 WHEN 'city' THEN 100
            WHEN 'state' THEN 2 END AS room
    FROM counted
), converted AS (
    SELECT *, CASE
        WHEN is_missing OR length(rtrim(raw_text, ' ')) > room THEN NULL
        WHEN column_name = 'state' THEN rpad(raw_text, 2, ' ')
        WHEN room IS NOT NULL THEN left(raw_text, room)
        WHEN column_name = 'latitude' THEN try_cast(number AS DECIMAL(10, 8))::VARCHAR
        WHEN column_name = 'longitude' THEN try_cast(number AS DECIMAL(11, 8))::VARCHAR
        WHEN column_name = 'capacity_mw' THEN try_cast(number AS DECIMAL(10, 2))::VARCHAR
        WHEN column_name = 'renewable_pct' THEN try_cast(number AS DECIMAL(5, 2))::VARCHAR
        WHEN column_name = 'opening_date' AND regexp_full_match(raw_text, {{date_pattern}})
            THEN try_cast(trim(raw_text) AS TIMESTAMP)::DATE::VARCHAR
        WHEN column_name = 'is_ai_focused' AND lower(raw_text) IN ('true', '1') THEN 'true'
        WHEN column_name = 'is_ai_focused' AND lower(raw_text) IN ('false', '0') THEN 'false'
    END AS stored_text
    FROM described
)
SELECT column_name, raw_text, cells,
    CASE WHEN is_missing THEN 'missing'
        WHEN stored_text IS NOT NULL OR column_name = 'is_ai_focused' THEN 'ok'
        WHEN room IS NOT NULL THEN 'too_long'
        WHEN number IS NOT NULL AND column_name <> 'opening_date' THEN 'overflow'
        ELSE 'malformed' END AS outcome,
    stored_text
FROM converted

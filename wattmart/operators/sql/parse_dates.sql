SELECT raw_text,
    CASE WHEN regexp_full_match(raw_text, {{date_pattern}}) THEN try_cast(trim(raw_text) AS TIMESTAMP) END AS date,
    coalesce(raw_text NOT IN ({{missing_tokens}}) AND date IS NULL, false) AS malformed
FROM (SELECT date AS raw_text FROM price_feed)

SELECT name, is_ai_focused AS raw_text,
    CASE WHEN lower(raw_text) IN ('true', '1') THEN true
        WHEN lower(raw_text) IN ('false', '0') THEN false END AS is_ai_focused
FROM facility_feed

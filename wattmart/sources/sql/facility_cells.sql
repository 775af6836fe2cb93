SELECT CASE WHEN COLUMNS(*) NOT IN ({{missing_tokens}}) THEN COLUMNS(*) END
FROM facility_feed

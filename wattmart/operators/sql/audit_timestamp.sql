SELECT *, TIMESTAMP '2026-03-01' AS last_updated FROM facility_feed

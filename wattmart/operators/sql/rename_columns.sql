SELECT * RENAME (city AS location_city, state AS location_state, renewable_pct AS renewable_energy_pct)
FROM facility_feed

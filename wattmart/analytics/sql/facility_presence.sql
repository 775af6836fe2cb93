SELECT state, state_name, EXISTS (FROM datacenters WHERE location_state = state) AS has_dc_in_dataset
FROM state_subsidies

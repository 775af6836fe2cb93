SELECT * FROM ({{dated_readings}}) JOIN datacenters USING (datacenter_id)

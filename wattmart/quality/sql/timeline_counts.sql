SELECT state, records FROM ({{timeline_coverage}})

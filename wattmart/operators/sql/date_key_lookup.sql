SELECT * EXCLUDE (moment) REPLACE (moment AS date) FROM ({{keyed_price_cells}})

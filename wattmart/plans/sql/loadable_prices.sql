SELECT * EXCLUDE (batch_ref, fate) FROM ({{converted_prices}}) WHERE fate = 'loadable'

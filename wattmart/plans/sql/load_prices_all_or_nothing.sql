SELECT batch_ref, count(*) AS rows_read,
    count(*) FILTER (fate = 'unmatched') AS rows_unmatched,
    count(*) FILTER (fate = 'rejected') AS rows_rejected,
    if(rows_rejected > 0, 'failed', 'loaded') AS status,
    if(rows_rejected > 0, 0, rows_read - rows_unmatched) AS rows_stored
FROM ({{converted_prices}})
GROUP BY batch_ref

WITH screened AS (
    SELECT *, count(*) OVER recent AS days, median(total::DECIMAL(30, 4)) OVER recent AS usual
    FROM ({{daily_totals}})
    WINDOW recent AS (PARTITION BY datacenter_id ORDER BY date_id RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT datacenter_id, full_date, total AS energy_mwh, days::INT AS baseline_days, usual::DOUBLE AS baseline_mwh,
    if(total > usual, 'spike', 'drop') AS kind
FROM screened
WHERE days >= 14 AND usual > 0 AND (total > 2 * usual OR 2 * total < usual)

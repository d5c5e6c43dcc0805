SELECT day_text, (row_number() OVER (ORDER BY day_text DESC))::INT AS fetch_order
FROM (
    SELECT day_text FROM trading_calendar WHERE sheet = 'calendar' AND day_text IS NOT NULL
    EXCEPT SELECT day_text FROM trading_calendar WHERE sheet = 'holiday'
    EXCEPT SELECT replace(day, '/', '') FROM download_fields WHERE folder = 'valuation' AND trade_date IS NOT NULL
)

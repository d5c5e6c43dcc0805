SELECT
    code, trade_date,
    @number(f[2]) AS close_price,
    @number(f[3]) AS price_change,
    @number(f[4]) AS volume,
    @number(f[5]) AS inst_buy,
    @number(f[6]) AS inst_sell,
    @number(f[7]) AS inst_net,
    @number(f[8]) AS foreign_buy,
    @number(f[9]) AS foreign_sell,
    @number(f[10]) AS foreign_net,
    file_name
FROM download_fields WHERE folder = 'volume' AND trade_date IS NOT NULL AND code IS NOT NULL AND f[2] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY file_name, row_id) = 1

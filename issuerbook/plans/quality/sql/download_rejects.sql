WITH assessed AS (
    SELECT *, CASE
        WHEN @trim(line) = '' THEN 'blank'
        WHEN NOT well_formed THEN 'field_count'
        WHEN trade_date IS NULL THEN 'bad_day'
        WHEN code IS NULL THEN 'no_code'
        WHEN len(list_filter(
            CASE folder WHEN 'volume' THEN f[2:10] WHEN 'valuation' THEN f[5:11] ELSE f[3:7] || f[9:9] END,
            lambda x: x <> '-' AND @number(x) IS NULL
        )) > 0 THEN 'bad_number'
    END AS reason
    FROM download_fields
)
SELECT row_id, folder, file_name, line_no, reason, line FROM assessed WHERE reason IS NOT NULL

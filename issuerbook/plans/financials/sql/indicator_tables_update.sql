WITH cells AS (
    SELECT *, string_split(item, ' ')[1] AS word FROM usable_cells
    WHERE feed = 'indicator' AND word IN (
        'PBR', 'PER', 'ROE', '순이익률', '영업이익률',
        '주당순이익(EPS,개별)', '주당순이익(EPS,연결지배)', '주당순자산(지분법)', '주당', '시가'
    )
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY code, period, date_text)
)
SELECT
    code, period, date_text, fetched_at,
    avg(value) FILTER (word = 'PBR') AS pbr,
    avg(value) FILTER (word = 'PER') AS per,
    avg(value) FILTER (word = 'ROE') AS roe,
    avg(value) FILTER (word = '순이익률') AS net_margin,
    avg(value) FILTER (word = '영업이익률') AS operating_margin,
    avg(value) FILTER (word = '주당순이익(EPS,개별)') AS eps_separate,
    avg(value) FILTER (word = '주당순이익(EPS,연결지배)') AS eps_controlling,
    avg(value) FILTER (word = '주당순자산(지분법)') AS bps,
    avg(value) FILTER (word = '주당') AS dps,
    avg(value) FILTER (word = '시가') AS dividend_yield
FROM cells GROUP BY ALL

WITH marked AS (
    SELECT *, coalesce(nullif(strpos(piece, ':'), 0), nullif(strpos(piece, '('), 0)) AS mark FROM description_pieces
), halves AS (
    SELECT *, coalesce(left(piece, mark - 1), piece) AS head, substr(piece, mark + 1) AS tail FROM marked
)
SELECT company_key, label, piece_no, code, name, as_of_text, @trim(head) AS item_name, @trim(tail) AS detail
FROM halves WHERE length(head) >= 2

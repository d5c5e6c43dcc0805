SELECT company_key, basis_header, @plain_basis(basis_header) AS basis, date_text FROM earnings_series
QUALIFY row_number() OVER (
    PARTITION BY company_key ORDER BY date_text DESC, period DESC, fetched_at DESC, basis_header DESC
) = 1

SELECT company_key, feed, item, value FROM indicator_snapshots JOIN listing_master USING (code)
QUALIFY row_number() OVER (PARTITION BY code, feed, item ORDER BY fetched_at DESC, row_id) = 1

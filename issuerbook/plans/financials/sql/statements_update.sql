SELECT company_key, s.* FROM stream_statement_upsert s JOIN tracked_companies USING (code)

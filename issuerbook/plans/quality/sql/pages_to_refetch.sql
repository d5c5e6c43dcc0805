WITH judged AS (
    SELECT *, CASE
        WHEN html IS NULL THEN 'no_page'
        WHEN html NOT LIKE '%</html>' THEN 'cut_off'
        WHEN NOT regexp_matches(html, '(id|class)="([^"]* )?(' || CASE kind
            WHEN 'statement' THEN 'div(Sonik|Daecha|Cash)[YQ]'
            WHEN 'main' THEN 'highlight_[DB]_[YQ]|bizSummaryContent'
            WHEN 'corp' THEN 'panguan[DB]_0[12]|divProduct|corpExport_[DB]'
            WHEN 'quote' THEN 'cop_analysis|summary_info|tab_con1'
            WHEN 'indicator' THEN 'indexTable[123]|item-data[12]'
            WHEN 'description' THEN 'ainfo_com'
            ELSE 'um_table'
        END || ')[" ]') THEN 'no_sections'
    END AS fault
    FROM landed_pages
)
SELECT
    company_key, code, kind, url, count(*) AS attempts, max(fetched_at) AS last_attempt_at,
    max(fetched_at) FILTER (fault IS NULL) AS last_success_at,
    first(fault ORDER BY fetched_at DESC, fault DESC) AS reason
FROM judged JOIN tracked_companies USING (code)
GROUP BY ALL HAVING last_success_at IS NULL OR last_success_at < last_attempt_at

"""Company financials: scraped fact cells, merged into history tables and published as time series."""

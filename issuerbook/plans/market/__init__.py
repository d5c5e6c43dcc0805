"""Market data: daily prices, valuations, record highs and trading volume by investor type."""

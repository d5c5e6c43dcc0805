"""Column expressions for scraped text, numbers, dates and markup. All run inside the JVM."""

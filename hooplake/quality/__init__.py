"""Data quality checks for scraped data: validation rules, profiling, reconciliation and unmatched name detection."""

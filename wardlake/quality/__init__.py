"""Data quality gates for bronze, silver and gold. Checks return result rows instead of raising."""

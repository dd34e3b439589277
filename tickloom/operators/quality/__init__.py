"""Data quality: row-level violations, the checks that count them, and the history of check results."""

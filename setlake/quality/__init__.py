"""Data quality checks for drops, fetches and the star schema."""

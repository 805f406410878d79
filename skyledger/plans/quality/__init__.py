"""Data quality checks for the topic and the weather table."""

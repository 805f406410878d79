"""Natural-language and SQL queries over the weather table."""

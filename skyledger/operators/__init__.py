"""Generic, schema-agnostic DataFrame operators with no weather-specific logic."""

"""Data sources and sinks: the weather API, topics, tables and the LLM."""

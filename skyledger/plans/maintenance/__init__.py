"""Jobs that load, restructure and version the stored table."""

"""Reports that summarise, rank and search the stored observations."""

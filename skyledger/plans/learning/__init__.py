"""Machine learning models trained with Spark on the stored observations."""

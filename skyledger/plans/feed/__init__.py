"""Producer jobs: fetching documents, publishing them, and reporting on requests and deliveries."""

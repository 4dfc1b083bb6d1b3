"""DataFrame -> DataFrame operators over messages, schemas and tables."""

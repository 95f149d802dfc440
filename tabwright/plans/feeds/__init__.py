"""CSV feed ingestion and export."""

"""Table schemas, loading, warehouse persistence and JSON export."""

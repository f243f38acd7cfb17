"""Marts, data-quality checks and report queries over RetailTables."""

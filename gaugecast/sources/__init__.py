"""Readers and writers for CSV deliveries and exports, and for Parquet tables and stores."""

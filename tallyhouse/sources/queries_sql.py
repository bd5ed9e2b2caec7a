"""DuckDB reference SQL for the round-trip queries, each of which should return its input unchanged."""

PARQUET_ROUNDTRIP_SQL = "SELECT * FROM order_items"
CSV_ROUNDTRIP_SQL = "SELECT * FROM order_changes"
LAKE_WRITE_SQL = "SELECT * FROM item_changes"
LAKE_READ_SQL = "SELECT * FROM order_payments"

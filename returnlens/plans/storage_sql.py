"""Reference SQL (DuckDB dialect) stating what the storage jobs return."""

from returnlens.plans.orders_sql import BUILD_LABELLED_ORDERS_SQL

# Reading the exported CSV back returns the labelled orders unchanged.
CSV_EXPORT_SQL = BUILD_LABELLED_ORDERS_SQL

SQL_QUERY_SQL = """
SELECT 'order_exports' AS table_name, count(*) AS n_rows FROM order_exports
UNION ALL SELECT 'forward_reports', count(*) FROM forward_reports
UNION ALL SELECT 'courier_shipments', count(*) FROM courier_shipments
UNION ALL SELECT 'linehaul_segments', count(*) FROM linehaul_segments"""

INGEST_RAW_EXPORTS_SQL = """
SELECT 'order_exports' AS table_name, 'loaded' AS status, count(*) AS rows_loaded, count(*) AS rows_total FROM order_exports
UNION ALL SELECT 'forward_reports', 'loaded', count(*), count(*) FROM forward_reports
UNION ALL SELECT 'courier_shipments', 'loaded', count(*), count(*) FROM courier_shipments
UNION ALL SELECT 'linehaul_segments', 'loaded', count(*), count(*) FROM linehaul_segments
UNION ALL SELECT 'absent', 'missing', 0, NULL"""

"""Star schema tables, keys and reporting views."""

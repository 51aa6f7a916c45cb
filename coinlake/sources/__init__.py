"""Readers: warehouse tables, text logs, JDBC tables and generated series."""

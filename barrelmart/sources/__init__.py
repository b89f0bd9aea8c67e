"""Ingestion and storage: input tables, downloaded files, warehouse tables and load jobs."""

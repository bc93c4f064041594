"""Layer runs that read and write tables: ingest, Silver and Gold refresh, backfill, incremental merge."""

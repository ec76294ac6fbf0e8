"""DataFrame-to-DataFrame operators: records, vault, mart, analytics, forecasts, backfill."""

"""Feed loads, backfills, reports, audits and run entry points, one module per domain."""

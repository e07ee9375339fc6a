"""Jobs that load and maintain tables. Each is idempotent and safe to rerun if interrupted."""

"""Writers for job outputs. Writes are idempotent and safe to interrupt."""

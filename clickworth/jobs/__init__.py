"""Jobs that keep stored tables up to date. All are idempotent and safe to restart after an interruption."""

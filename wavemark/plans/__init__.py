"""Entity extracts, refresh runs and the allowlist cleanse."""

"""Native column expressions shared by the pipelines (no Python UDFs)."""

"""Table writes: staged replacement, partition-scoped upserts, compaction and landing files."""

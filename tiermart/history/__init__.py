"""Change tracking between snapshots and incrementally maintained tables."""

"""Output sinks: atomically committed tables and snapshot handlers."""

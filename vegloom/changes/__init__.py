"""Change data capture (CDC): current table state, change history and stale report detection."""

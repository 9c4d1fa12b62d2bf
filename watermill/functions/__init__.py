"""Column expressions: event-time arithmetic, the event JSON codec and summary lines."""

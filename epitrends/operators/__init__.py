"""General DataFrame operators over cumulative counters."""

"""Data sources and sinks: input tables, stored tables, archives, exports and caches."""

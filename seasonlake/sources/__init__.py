"""Data sources and sinks: the results API, raw feeds, stored tables and views."""

"""Data sources and sinks: tables, topics, the data lake and serving targets."""

"""Data sources and sinks: files, the table store, SQL databases and the statistics API."""

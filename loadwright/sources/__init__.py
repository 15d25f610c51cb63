"""Data sources and sinks: tables, files, databases, JSON messages and workbooks."""

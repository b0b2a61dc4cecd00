"""Data sources and sinks: image storage, tables, exports and the shared directory."""

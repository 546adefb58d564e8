"""Table schemas, readers and writers, and the event topic source and sink."""

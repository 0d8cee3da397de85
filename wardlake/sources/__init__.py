"""Data sources and sinks: stores, databases, bundle sources and files."""

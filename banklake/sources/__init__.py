"""Data sources and sinks: raw files, lakehouse layers, CSV and the shared folder."""

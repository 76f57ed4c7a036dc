"""Data sources and sinks: tables, the web, PDF files and result files."""

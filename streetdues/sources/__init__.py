"""Data sources and sinks: feeds, landed files, stored tables and exports."""

"""Data sources and sinks: warehouse tables, feed responses, drop files and sheets."""

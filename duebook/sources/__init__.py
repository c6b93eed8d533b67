"""Storage I/O for feeds, CSV extracts, warehouse tables and results."""

"""Data sources: message topics, manually maintained list files and table directories."""

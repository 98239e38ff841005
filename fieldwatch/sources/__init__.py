"""Table loading, file listings, CSV form files and storage helpers."""

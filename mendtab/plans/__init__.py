"""End-to-end jobs: discover rules for a table set, clean tables, and the registry's named jobs."""

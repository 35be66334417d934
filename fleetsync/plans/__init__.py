"""End-to-end jobs: the language and status syncs and the query entry points."""

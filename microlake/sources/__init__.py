"""Lake tables, raw text scans and the landing zone."""

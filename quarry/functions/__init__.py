"""Column functions built from Catalyst expressions (plus a few vectorised UDFs)."""

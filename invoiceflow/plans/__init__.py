"""Named reports and whole jobs over a data folder: each takes (spark, path)."""

"""End-to-end jobs over a landing folder: each takes (spark, landing_dir) and returns a DataFrame."""

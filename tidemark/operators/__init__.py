"""DataFrame-to-DataFrame operators: merges, numbering, profiles and quality checks."""

"""Column expressions for projects, measures, releases, markup and CSV text."""

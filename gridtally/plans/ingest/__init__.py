"""Portal-to-coverage-table ingestion: link extraction, archive parsing, loading and audits."""

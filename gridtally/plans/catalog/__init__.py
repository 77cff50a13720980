"""Database catalog jobs: discovering state tables and registering their metadata."""

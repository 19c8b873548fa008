"""CSV exports for downstream tools, and import of legacy exports."""

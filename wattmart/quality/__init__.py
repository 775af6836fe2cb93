"""Read-only data quality checks: profiles, audits and control summaries."""

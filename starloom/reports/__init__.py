"""Dashboard, monitoring and audit reports."""

"""Maintenance jobs for run logs and the document collection."""

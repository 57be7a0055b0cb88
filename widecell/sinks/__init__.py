"""Sinks: sorted file layouts, staging and quarantine."""

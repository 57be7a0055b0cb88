"""The table store, load jobs, maintenance and ready-made queries."""

"""End-to-end plans: the discovery pipeline, stored tables and ready-to-run jobs."""

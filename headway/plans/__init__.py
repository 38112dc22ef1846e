"""Multi-step jobs that write tables: load, verify, publish, merge, cluster."""

"""Multi-step jobs that read a source and write warehouse tables. All are safe to rerun."""

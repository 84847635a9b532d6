"""Incremental jobs that read ledger files as they land."""

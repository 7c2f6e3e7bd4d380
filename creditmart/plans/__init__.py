"""Runnable jobs: the medallion layers, backfills, restarts and reports."""

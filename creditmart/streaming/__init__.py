"""Structured Streaming jobs over a landing folder of ledger files.

Every job reads the landing folder as a file stream (new files are picked up
in arrival order), keeps its progress in a checkpoint folder, and can be
stopped and restarted at any point without losing or repeating rows.
"""

"""Structured Streaming jobs: append unseen ledger rows, ingest wallet
statements as they land, and rescore the accounts new rows touch.

Every job keeps a checkpoint, so a restart resumes where it stopped, and
writes each micro-batch's output to its own ``epoch=<id>`` folder with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.
"""

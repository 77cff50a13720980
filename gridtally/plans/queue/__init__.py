"""Sync, maintenance and reporting for the queue of uploads awaiting import."""

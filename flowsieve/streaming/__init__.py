"""Structured Streaming jobs that keep stored tables up to date.

Each job takes a streaming DataFrame and a checkpoint directory, and returns a writer. The caller
sets the trigger and starts the query. Restarting from the same checkpoint neither loses nor
duplicates data.
"""

"""Structured Streaming jobs.

Each job stores its checkpoint and tables in a layer, where the tables can be queried by name in SQL. Rerunning a
job resumes from its checkpoint. Writes are idempotent, so a micro-batch replayed on restart is not applied twice.
"""

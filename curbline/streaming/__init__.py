"""Structured Streaming jobs over incoming trip files.

Trips can arrive up to a year late and must all be counted, so no job sets a watermark. Instead,
state is kept per hour, zone or time window, never per trip. Every job resumes from its checkpoint
on restart and writes idempotently, so a replayed batch cannot create duplicates.
"""

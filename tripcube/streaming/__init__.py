"""Structured Streaming jobs: bucket listings and trip rows as streams.

Progress is durable through each query's checkpoint, and every sink write
is keyed by micro-batch (or replaces a whole result), so a restarted query
neither loses nor repeats work.  No watermark is used: a republished drop
may correct any month, however old.
"""

"""Structured Streaming jobs that read deliveries from landing directories.

Every job stores its checkpoint and tables under one `root`, and resumes when restarted with the same
root. Scrapes can arrive weeks late and must not be dropped, so no job sets a watermark. State that grows with the
number of box score lines is therefore persisted in tables sorted by game. Each micro-batch scans only its game ID
range and shuffles only the rows of its own games; the state store holds nothing larger than one row per player.
"""

"""Apply the batch pipeline's rules to files as they arrive, using Structured Streaming.

No stream uses a watermark. Sales can arrive weeks late and a few are dated years in the future,
so any watermark would drop valid rows.
"""

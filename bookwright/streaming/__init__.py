"""Structured Streaming jobs that keep warehouse tables up to date.

Bookkeeping records can arrive arbitrarily late and must still be processed, so no job sets a watermark.
"""

"""Structured Streaming jobs that keep warehouse tables up to date between batch runs.

A job takes a `Warehouse` and a streaming DataFrame and returns a `DataStreamWriter`; the caller
sets the trigger and starts it. No job sets a watermark, because late data must never be dropped.
"""

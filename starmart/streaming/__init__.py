"""Structured Streaming jobs that keep warehouse tables up to date.

Every job returns a configured ``DataStreamWriter``. Start it to run continuously, or pass it to
``sink.run_available_now`` to process the available data and stop. No job sets a watermark,
because orders can arrive up to a year late and must not be dropped.
"""

"""Structured Streaming jobs that keep warehouse tables up to date.

Each job returns a stream writer. Start it with any trigger, or pass it to ``run_available_now`` to process
the available data and stop. No job uses a watermark: sales can arrive months late and none may be dropped.
State that grows with sales volume is therefore stored in tables, and Spark's state store only holds state
bounded by the number of time buckets. Results are independent of input order, batch boundaries and restarts.
"""

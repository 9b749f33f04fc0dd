"""Warehouse tables updated incrementally with Structured Streaming.

Arbitrarily late data is accepted, so there is no watermark that would let a state store evict
state. Each job therefore keeps its state in its own table. A micro-batch writes only what it
changes and reads only the affected partitions, except for the user table, which is scanned for
the batch's users.
"""

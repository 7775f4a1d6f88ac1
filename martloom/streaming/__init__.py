"""Streaming jobs that incrementally update warehouse tables as files arrive.

Inactivity sessions eventually close, so they are kept in Spark's state store until the watermark passes them.

The other tables accept arbitrarily late data, so a watermark cannot bound their state. The stored table serves as the
state instead: each micro-batch is aggregated and appended to a segmented table or, for ad spend, upserted into the
affected date partitions. Updates are order-independent and idempotent, which gives exactly-once results on restart.
"""

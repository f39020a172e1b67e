"""Structured Streaming versions of the hourly jobs, which process polls as they arrive.

A poll may arrive arbitrarily late and must still be processed, so a watermark could never evict
state. The jobs therefore keep no executor state: each micro-batch is merged into a stored table,
with conflicts resolved by the highest ``poll_id``. These merges are idempotent and commutative, so the
result does not depend on batch boundaries, batch order, or a batch being replayed after a restart.
``day_state`` and ``hours.get_recent_readings`` are the stateful alternatives.
"""

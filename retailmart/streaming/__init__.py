"""Streaming jobs whose results are independent of batch boundaries, arrival order and restarts.

Events can arrive days late and must still be counted, so no job drops rows with a watermark.
Instead, each job merges its micro-batches into persisted tables. Tables commit the batch ID
together with the data, so replaying a batch after a failure is a no-op.
"""

"""Structured Streaming jobs: landing ingestion, incremental silver, live leaderboard,
index refresh and the end-to-end refresh.

Every stream writes through ``foreachBatch``.  Before a micro-batch writes anything it
records which table batch its epoch maps to; all writes replace that batch's partitions.
If the query stops part-way and restarts, Spark replays the uncommitted epoch, which
maps to the same batch and overwrites the same partitions: nothing is lost and nothing
is written twice.  Spark commits the epoch (the consumption offset) only after the
batch function returns, i.e. after all writes.
"""

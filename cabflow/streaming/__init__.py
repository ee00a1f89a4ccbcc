"""Streaming jobs: keep result tables current while trip files arrive.

Each job reads a folder of trip files with Structured Streaming and handles
every micro-batch with ``foreachBatch``: the batch's rows land in a table
partitioned by period and batch id (a replayed batch overwrites its own
partitions), and only the periods the batch touched are recomputed or merged
into the result. Exact distinct counts and the shift sessionization need the
whole period, which this keeps exact for late rows without unbounded state
stores. The stream's checkpoint lets a restarted job resume where it stopped.
"""

"""Structured Streaming versions of the order cleaning and the monthly marts.

Raw rows arrive as Parquet files in a landing folder, in any order and with
any delay. Cleaning is stateless and goes straight to an exactly-once file
sink. The marts are kept current with `foreachBatch`: each micro-batch
appends its rows to batch-partitioned stores (a replayed batch overwrites
its own partition, so nothing counts twice), then recomputes only the
purchase months the batch touched and swaps those month partitions of the
result in place. A row is never dropped for arriving late: there is no
watermark, and an old month is simply recomputed.
"""

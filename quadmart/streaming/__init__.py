"""Streaming jobs that process feed files as they arrive.

By default, a job processes all available files, stops and returns its table. Rerunning it with the
same target processes only new files. A ``TriggerConfig`` with an interval keeps it running.

No job uses a watermark, because duplicate and late rows can arrive after any delay. Jobs that must
count each row exactly once deduplicate each micro-batch against a ``RangePartitionedTable`` of ids
in their own target. Leading bids are unaffected by duplicates, so they use a streaming aggregation
backed by the RocksDB state store.
"""

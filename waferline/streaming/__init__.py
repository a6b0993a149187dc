"""Structured Streaming jobs over the feeds and the landing listing.

Streams read files as they land (file sources with declared schemas) and
keep their progress in a checkpoint folder, so a stopped job resumes where
it left off.  Results are written by ``foreachBatch`` in a way that is safe
to replay: each micro-batch replaces whole partitions (or whole staged
batches) rather than appending, so a batch that runs twice after a
failure leaves the same result as running once.
"""

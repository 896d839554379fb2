"""Structured Streaming versions of the feed's jobs.

Every stream writes through ``foreachBatch`` with writes that a replayed
batch repeats exactly, so together with the query's checkpoint results are
exactly-once.  Append-style outputs (answers, ingested records) go to a
partition per micro-batch id, replaced on replay.  Running aggregations run
in update mode and merge the keys each batch changed into a current table
partitioned by day, rewriting only the day folders the batch touched; the
feed stream republishes the whole feed each batch.
"""

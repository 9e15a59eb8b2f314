"""Structured Streaming versions of the landing and report jobs.

Late rows are never dropped, so no watermark bounds the state.  Two patterns
keep the results exact:

* aggregates that Spark can maintain (daily statistics) use a streaming
  aggregation in update mode; its state store is exactly-once through the
  checkpoint, and each micro-batch's changed groups replace their rows in the
  sink;
* results made of whole rows (first arrivals, tied peaks) use the sink table
  itself as the state: each micro-batch is merged into the sink partitions it
  touches.  The merge is a min/max over whole rows, so replaying a batch after
  a failure gives the same table.

Every query keeps its progress in a checkpoint folder, so it can be stopped and
started again without losing or doubling rows.
"""

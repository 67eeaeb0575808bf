"""The feed workload on feeds read as streams.

Each function takes a streaming DataFrame (for example
``spark.readStream.schema(...).parquet(landing_folder)``), a sink path and a
checkpoint folder, and starts one Structured Streaming query. Restarting
with the same checkpoint resumes where the last run stopped; sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writes keyed by
batch id, which a replayed batch overwrites instead of duplicating.
"""

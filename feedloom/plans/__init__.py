"""The questions and jobs of the feed-curation workload.

Each public function named after a question takes ``(spark, folder)``, reads
the raw tables under ``folder`` and returns a lazy DataFrame. The
DataFrame-level building blocks they use are public too, so a caller with
other inputs (a landed feed, a stream batch) can run the same logic.
"""

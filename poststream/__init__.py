"""poststream: batch and streaming analytics for social-media post ingest, on Spark.

Posts arrive as JSON messages on a topic, are archived raw, cleaned by one set of
DataFrame transforms shared by batch and streaming jobs, merged into a keyed
serving table and monitored for data-quality errors.  Every transform takes and
returns a DataFrame and runs no action, so Catalyst plans each job as a whole.
"""

__all__ = ["schema"]

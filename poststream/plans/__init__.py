"""Named queries: each function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``.  Queries that
write (archives, snapshots, quarantine tables, stream outputs) put their
output under a fresh folder inside the session's checkpoint folder and return
what they wrote, read back.
"""

"""Structured Streaming jobs: archive, clean-and-monitor, upserts, sessions and watermark audits.

Every job takes its source stream and explicit output and checkpoint paths,
starts one or more streaming queries and returns them; the caller chooses the
trigger (``availableNow`` for scheduled runs, a processing-time interval for
continuous ones).  Per-batch outputs are written under ``epoch=<batch id>`` with
overwrite, so a replayed micro-batch replaces its own output instead of adding
to it; running results (window counts, error totals, the serving table) are
folded into two alternating state slots tagged with the batch id.
"""

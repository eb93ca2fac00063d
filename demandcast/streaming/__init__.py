"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Readings can arrive months late and supersede earlier versions, so there is no watermark and
late data is never dropped. Per-reading state is therefore kept in stored tables rather than
executor memory. Results do not depend on arrival order, batch boundaries or restarts.
"""

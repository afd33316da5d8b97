"""Incremental loads with Structured Streaming: each run reads only files that arrived
since the last one, keeps its progress in a checkpoint, and never drops late data.

* ``fact``       - the hourly-refresh fact kept current, appended exactly once per file
* ``dimensions`` - users (and new time keys) folded in batch by batch
* ``hourly``     - plays per event hour, republished after every batch
* ``serving``    - the (session, item) lookup table merged batch by batch
* ``dedup``      - the event log delivered downstream without repeated lines
"""

"""Writers: the cell store and text outputs.

Stream outputs (per-batch counts, relays to a folder or a topic, saved
progress) are written by ``tessera.streaming.pipelines``.
"""

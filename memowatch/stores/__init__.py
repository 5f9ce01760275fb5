"""Persistent tables maintained by incremental loads.

Each merge reads the state committed by earlier loads and writes only its own batches, so a failed
merge can be safely retried.
"""

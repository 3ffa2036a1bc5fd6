"""Pipelines composed from operators: the joined view of the inputs, the staged build and incremental updates."""

"""Whole jobs: read the inputs of a data folder, run, publish outputs."""

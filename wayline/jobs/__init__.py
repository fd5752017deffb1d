"""Rerunnable batch jobs that read input paths and write tables to an output directory.

Each job writes only its own tables in the output directory and overwrites them on a rerun.
Report jobs write their ``summary`` table last.
"""

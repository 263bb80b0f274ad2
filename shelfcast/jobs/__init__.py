"""Batch jobs that read their inputs from paths and write named outputs into a folder.

Rerunning a job overwrites its own outputs and leaves other files in the folder unchanged.
"""

"""Restartable streaming jobs.

Each job takes its input and output locations and a ``runner.StreamRunConfig``, and returns its sink. When restarted
with the same checkpoint, it resumes where it stopped.
"""

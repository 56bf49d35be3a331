"""Runnable jobs: each takes a session and a capture folder and returns a DataFrame.

The job functions fix the parameters of the standing reports (window sizes,
watch lists, zones) and read their input tables from the folder.
"""

"""Streaming jobs.

Each ``start_*`` function takes its input streams and an output folder, and returns the running query. The folder
holds the results and the checkpoint, so restarting with the same folder resumes where the job stopped. By default
a job processes the available data and stops; with a trigger ``interval``, such as ``"5 minutes"``, it keeps running.
"""

"""Batch jobs on the camera network tables.

Each job takes a session and a data folder and returns a DataFrame. Jobs that write data take an ``output``
folder and return the written data. By default they write to scratch space, which lasts until the application ends.
"""

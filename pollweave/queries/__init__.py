"""Every job as a function of a session and a folder of input tables, run with its default settings.

A query that stores something does so in a fresh scratch folder, which is removed when the application ends. To keep
those tables, or to change a setting, call the job in :mod:`pollweave.plans` or :mod:`pollweave.streaming` instead.
"""

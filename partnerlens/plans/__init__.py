"""Runnable reports: read a folder of tables, apply a report with its usual
parameters, and return (``reports``) or write (``jobs``) the result."""

"""Reporting periods, report composition, sinks and runnable jobs."""

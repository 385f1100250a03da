"""Reporting outputs: stored query results, HTML reports, dashboard queries and file exports."""

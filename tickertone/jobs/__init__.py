"""Batch jobs that run plans and handle their outputs, quarantine tables, reports and reruns."""

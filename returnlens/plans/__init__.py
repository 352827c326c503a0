"""Execution plans: session settings, join strategies, workspace folders and
the end-to-end jobs that compose the operators."""

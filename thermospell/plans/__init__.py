"""Batch jobs that combine sources and operators, and the tables they maintain."""

"""Readers for input tables and files, and the output store for job results."""

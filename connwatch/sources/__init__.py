"""Readers for the job's inputs: line tables, topics, stored tables and listings."""

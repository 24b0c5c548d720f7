"""Batch jobs by domain: stations, web log, address ranges, people, message log, words."""

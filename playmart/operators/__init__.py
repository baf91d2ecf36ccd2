"""Reusable table operators: matching joins, merges, ids, sinks and keyed tables."""

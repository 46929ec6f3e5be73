"""Warehouse plans: facts, dimensions, marts and logged runs composed from operators."""

"""Warehouse jobs composed from the operators: silver, gold, quality, loads and reports."""

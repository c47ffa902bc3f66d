"""Helpers for building Spark SQL expressions.

They take and return SQL strings. Strings compose easily, and a whole expression reaches the JVM in
one call instead of one call per operator, which keeps plan building fast for wide projections.
"""

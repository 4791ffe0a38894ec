"""Relational and feature operators: plain functions from DataFrame to DataFrame that compose
with ``DataFrame.transform`` and leave planning to Catalyst."""

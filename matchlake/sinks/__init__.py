"""Sinks that export the tables to CSV dumps and relational databases."""

"""Readers for the delivery and registry tables, and writers for results."""

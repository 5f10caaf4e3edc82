"""Readers for the input tables and the raw message logs."""

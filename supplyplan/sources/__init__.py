"""Readers for the planning tables and submitted workbooks."""

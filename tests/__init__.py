"""Tests for the supply planning library."""

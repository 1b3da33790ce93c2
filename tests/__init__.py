"""Tests for the dutylens library."""

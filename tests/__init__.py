"""Tests for the tiffin package."""

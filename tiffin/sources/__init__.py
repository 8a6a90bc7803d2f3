"""Readers for the warehouse's source systems."""

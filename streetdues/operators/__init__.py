"""Reusable DataFrame operators, independent of payment rules and storage."""

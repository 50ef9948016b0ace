"""Composed jobs and reports over the trip tables."""

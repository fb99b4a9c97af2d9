"""Pipelines and reports: cleaning, the row, staged and daily stars, their
reports, and profiles of the event data."""

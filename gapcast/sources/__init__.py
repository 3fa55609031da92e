"""Readers for the landed tables, delivery bookkeeping, archives and calendars."""

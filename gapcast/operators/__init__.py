"""DataFrame → DataFrame operators of the gap pipeline."""

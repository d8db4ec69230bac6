"""Composed jobs, report output and the statements that state some results independently."""

"""Whole-table operators: scoring, error, gradient and profiles."""

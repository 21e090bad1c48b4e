"""Iterative training plans and the batch jobs built on them."""

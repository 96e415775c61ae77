"""Reusable DataFrame transformations that are independent of the shop's data model."""

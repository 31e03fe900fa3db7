"""Reusable DataFrame transformations, designed to avoid task skew from hot keys."""

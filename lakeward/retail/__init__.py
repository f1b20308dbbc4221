"""Retail business logic as DataFrame transformations: cleaning, marts and analyses."""

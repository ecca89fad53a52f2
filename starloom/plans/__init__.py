"""Whole jobs: loads into the dimensions, silver loads and gold publications."""

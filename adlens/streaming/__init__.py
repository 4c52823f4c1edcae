"""Continuous versions of the load, the quality scorecard and the monthly mart."""

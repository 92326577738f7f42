"""Whole jobs: the daily results of one set of inputs and the jobs that
publish them."""

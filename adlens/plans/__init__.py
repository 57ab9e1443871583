"""Whole jobs: read the inputs of a data folder, run the operators, return or store results."""

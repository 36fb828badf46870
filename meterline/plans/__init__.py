"""Whole runs built from the operators: jobs over a data folder and warehouse loads."""

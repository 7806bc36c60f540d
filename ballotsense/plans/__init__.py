"""End-to-end jobs: each reads the tables of one folder and returns a DataFrame."""

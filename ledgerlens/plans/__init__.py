"""End-to-end jobs: read a table folder, run operators, publish results."""

"""End-to-end batch jobs: each reads boxes, applies operators, stores the result and reports on it."""

"""Query plans built from the operators: single requests, request tables, points tables."""

"""Ratings, networks and predictive models, fitted on the core and tracking tables."""

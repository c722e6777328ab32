"""Exploratory analysis of the feeds: samples, counts and profiles over all landed responses."""

"""Modelling jobs: scoring, peer grouping, forecasting and client entity resolution."""

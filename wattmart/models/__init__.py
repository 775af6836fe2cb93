"""Fitted models: projections, forecasts, estimates, segments and price effects."""

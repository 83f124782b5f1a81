"""Fitted models of prices, supply and market structure."""

"""Distributed model fitting, scoring and evaluation. A point is a row with an ``array<double>`` ``position`` column."""

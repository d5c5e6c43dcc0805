"""Analyses on top of the published tables: screens, growth, flows, returns and peer groups."""

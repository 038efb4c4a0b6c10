"""Small, interpretable models whose coefficients, rules and centroids can be inspected."""

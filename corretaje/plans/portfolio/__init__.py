"""Load the policy portfolio from the feeds, validate it and repair it."""

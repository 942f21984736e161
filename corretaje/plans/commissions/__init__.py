"""Commission reports, the month-end close, incentive points and statistics."""

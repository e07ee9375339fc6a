"""Zone graph algorithms. Trips are aggregated into routes once, before any iterative joins."""

"""The demand, speed and tip reports, their two suites, and the runs that publish them."""

"""Models trained on all trips: tariffs, durations, tips, destinations, demand and anomalies."""

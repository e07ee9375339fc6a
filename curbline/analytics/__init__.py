"""Demand, revenue, route, speed and fleet analyses that extend the core reports."""

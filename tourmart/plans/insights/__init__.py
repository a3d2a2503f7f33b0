"""Analyses of demand, bookings and audiences that go beyond the fixed dashboards."""

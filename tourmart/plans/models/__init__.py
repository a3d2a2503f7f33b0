"""Models trained on bookings and searches."""

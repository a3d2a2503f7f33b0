"""Build the dashboard reports and publish them as JSON or to a database."""

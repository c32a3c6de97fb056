"""Request plans: which provider calls one hourly run makes."""

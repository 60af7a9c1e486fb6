"""Reports and derived tables on engagement, sessions, notifications and revenue."""

"""Jobs that load and maintain the stored catalogue."""

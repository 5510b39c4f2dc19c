"""Jobs that snapshot tables and restore them."""

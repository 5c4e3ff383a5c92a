"""Jobs that chain operators and writes, in an order that is safe to stop and restart."""

"""Jobs that detect and track fraudulent IP addresses and devices."""

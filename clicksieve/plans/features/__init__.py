"""Jobs that transform raw clicks into model features."""

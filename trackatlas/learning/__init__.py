"""Models trained on GPS points and the rendered map."""

"""Reading input tables, publishing dataset versions, and the model registry."""

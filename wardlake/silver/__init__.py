"""Silver layer: parse resources into flat, typed tables and maintain those tables."""

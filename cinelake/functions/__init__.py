"""Column-to-column building blocks (JSON access, text, dates, genres)."""

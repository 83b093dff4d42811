"""Recommender models. User and movie state is stored in tables rather than in memory."""

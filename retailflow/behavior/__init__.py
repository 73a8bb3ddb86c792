"""User behavior analytics over the full history: sessions, products, audiences and experiments."""

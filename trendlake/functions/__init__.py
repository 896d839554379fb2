"""Column-level building blocks: tags, request tokens, metrics and dates."""

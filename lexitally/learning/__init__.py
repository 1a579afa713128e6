"""Models trained on word counts: similarity, clustering, topics, genres and authorship."""

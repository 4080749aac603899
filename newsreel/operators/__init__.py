"""Reusable DataFrame operators: grouping, ranking, upserts, similarity,
sketches and near-duplicate detection."""

"""Data mining: identity resolution, track centrality, market basket analysis and near-duplicate detection."""

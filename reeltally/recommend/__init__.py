"""Count-based recommenders: audience overlap, tag similarity, association rules and genre rankings."""

"""Reports on the users, issues, labels and user locations of each repo."""

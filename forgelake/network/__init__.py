"""Network analysis of the contributor-repository graph and of repositories that share commits."""

"""Repository scoring: seven metrics, bucketed into deciles and weighted to produce a leaderboard."""

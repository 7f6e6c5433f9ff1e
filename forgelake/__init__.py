"""A Spark warehouse for activity on a code-hosting service, from API responses to a leaderboard."""

__version__ = "0.1.0"

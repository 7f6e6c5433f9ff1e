"""Reports on repositories, daily activity, pull requests, issues and contributors."""

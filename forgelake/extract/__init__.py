"""Extract landed API responses into CSV drops."""

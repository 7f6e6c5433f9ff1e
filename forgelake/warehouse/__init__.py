"""The cleaned layer, the repository history and the star schema."""

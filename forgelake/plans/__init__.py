"""End-to-end jobs that chain extraction, loading, cleaning, modelling and scoring."""

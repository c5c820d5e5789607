"""The warehouse load pipeline: from source tables through bronze and silver to the gold star schema."""

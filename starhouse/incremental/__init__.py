"""Incremental loads that apply change feeds to an existing warehouse without a full rebuild."""

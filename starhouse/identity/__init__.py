"""Customer master data management: snapshot diffs and identity resolution."""

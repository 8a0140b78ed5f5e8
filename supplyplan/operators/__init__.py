"""Planning logic implemented as DataFrame transformations."""

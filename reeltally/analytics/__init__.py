"""Statistics and reports, implemented as DataFrame transformations."""

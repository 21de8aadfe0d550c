"""The eleven warehouse models, implemented as DataFrame transformations and grouped by subject area."""

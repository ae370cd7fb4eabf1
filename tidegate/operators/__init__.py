"""Pipeline steps, implemented as DataFrame transformations."""

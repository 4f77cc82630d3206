"""The warehouse models, from staging to the star schema, as DataFrame transformations."""

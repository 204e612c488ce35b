"""DataFrame transformations that build the survey report from observations."""
